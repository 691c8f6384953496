"""Extract the main text of web pages using tag-path ratios (based on Wu, Li, Hu and Wu, 2013).

Blocks of the same type share a tag path from the root. Articles have long, punctuated blocks, so
each path is scored by its text length and punctuation per block. Scores are then smoothed across
related paths, so headings and lists are kept with the surrounding paragraphs. Paths that score
close to the maximum are classified as content.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length

from keepset.llm.html_blocks import HEADING_TAGS, Block, Element, parse_blocks

# Tags, and words in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = set(
    """ad ads adv promo banner nav pagination toolbar topbar header masthead foot contentinfo
    copyright aside complementary widget related recommended trending consent gdpr notice alert
    popup modal dialog subscribe signup login search share sharing social reply replies respond
    disqus""".split()
)
# These stems also match as substrings, as in "mainmenu" or "commentlist".
_BOILERPLATE_STEM_PATTERN = re.compile(
    "advert|adsby|sponsor|menu|navbar|navigation|topnav|breadcrumb|footer|sidebar|cookie"
    "|newsletter|comment(?!ary)"
)
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
# Modifiers such as "has-sidebar" describe the surrounding layout, not the element itself.
_MODIFIER_PATTERN = re.compile(
    r"\b(?:has|no|with|without)[-_]\S*|\b(?:ad-free|comments-(?:open|closed))"
)
_LABEL_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PUNCTUATION_PATTERN = re.compile(r"[.,;:!?。，、；：！？]")

# The fraction of a score that propagates out of a page region, and into a nested div.
_OUTWARD_DECAY = 0.1
_INWARD_DECAY = 0.6
# Score multipliers for paths near a headline, inside an article element, and inside the page's
# main element or an article element that contains the headline.
_NEAR_HEADLINE_WEIGHT = 4
_ARTICLE_WEIGHT = 2
_MAIN_ARTICLE_WEIGHT = 16
# Score multiplier for regions that look like a sidebar (high link density) or a user comment (a
# few blocks, the first of which is short enough to be a name).
_ASIDE_WEIGHT = 0.25
_ASIDE_LINK_DENSITY = 0.35
_COMMENT_BLOCKS = 4
_NAME_CHARS = 40
# Paths above this link density are treated as navigation.
_MAX_LINK_DENSITY = 0.7


@dataclass(eq=False)
class _TagPath:
    """A tag path from the root, with aggregate statistics for the blocks at that path."""

    parent: "_TagPath | None"
    tag: str
    is_region: bool = True
    in_article: bool = False
    under_headline: bool = False
    is_aside: bool = False
    prior: int = 1
    n_blocks: int = 0
    n_chars: int = 0
    n_link_chars: int = 0
    n_marks: int = 0

    @property
    def is_links(self) -> bool:
        return (
            self.tag not in HEADING_TAGS
            and self.n_link_chars > _MAX_LINK_DENSITY * self.n_chars
        )

    def fused_ratio(self) -> float:
        """Combine the text and punctuation ratios into one score, using block count as confidence."""
        if not self.n_blocks or self.is_links:
            return 0.0
        text_ratio = max(self.n_chars - self.n_link_chars, 1) / self.n_blocks
        punctuation_ratio = self.n_marks / self.n_blocks
        weight = self.prior * (_ASIDE_WEIGHT if self.is_aside else 1)
        return weight * text_ratio * math.sqrt((1 + punctuation_ratio) * self.n_blocks)


@dataclass
class _Contents:
    """Statistics for an element's subtree. ``is_titled`` means it has an h1 or main element."""

    first: Block | None = None
    n_blocks: int = 0
    n_chars: int = 0
    n_link_chars: int = 0
    is_titled: bool = False

    def add(self, other: "_Contents") -> None:
        self.n_blocks += other.n_blocks
        self.n_chars += other.n_chars
        self.n_link_chars += other.n_link_chars
        self.is_titled |= other.is_titled

    def looks_like_an_aside(self) -> bool:
        element, text, link_chars = self.first
        starts_with_name = len(text) <= _NAME_CHARS and (
            element.tag == "div" or link_chars > 0
        )
        is_comment = starts_with_name and self.n_blocks <= _COMMENT_BLOCKS
        is_link_heavy = self.n_link_chars > _ASIDE_LINK_DENSITY * self.n_chars
        return (is_comment or is_link_heavy) and not self.is_titled


def extract_main_text(pages_df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Extract the article from ``html`` into ``text``, with its code point count as ``n_chars``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, hidden elements and user
    comments are removed. Character references are decoded, whitespace within a block is collapsed,
    and blocks are separated by a blank line. A path counts as content if its smoothed score is at
    least ``threshold`` times the maximum, so tied paths are all kept.

    Each page is processed in full and independently, in linear time and without a shuffle, so null
    ids and duplicate rows need no special handling. A null page, or one without an article, yields
    an empty string. Existing ``text`` and ``n_chars`` columns are overwritten; others pass through.
    """

    @arrow_udf("string")
    def main_text_udf(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html.as_py() or "", threshold) for html in htmls], pa.string()
        )

    extracted_df = pages_df.withColumn(
        "text", main_text_udf(col("html").cast("string"))
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def main_text(html: str, threshold: float = 0.5) -> str:
    elements, blocks = parse_blocks(html)
    path_by_element = _build_tag_paths(elements, blocks)
    blocks = [block for block in blocks if block.element in path_by_element]
    for block in blocks:
        path = path_by_element[block.element]
        path.n_blocks += 1
        path.n_chars += len(block.text)
        path.n_link_chars += block.link_chars
        path.n_marks += len(_PUNCTUATION_PATTERN.findall(block.text))

    paths = list(dict.fromkeys(path_by_element.values()))
    near_headline = _smooth_scores(
        {path: float(path.tag == "h1") for path in paths}, outward=0, inward=1
    )
    raw_scores = {
        p: p.fused_ratio() * (_NEAR_HEADLINE_WEIGHT if near_headline[p] else 1)
        for p in paths
    }
    scores = _smooth_scores(raw_scores, _OUTWARD_DECAY, _INWARD_DECAY)
    cutoff = threshold * max(raw_scores.values())
    content_paths = {
        path for path in paths if scores[path] >= cutoff and not path.is_links
    }

    selected = [
        i
        for i, block in enumerate(blocks)
        if path_by_element[block.element] in content_paths
    ]
    last_path = path_by_element[blocks[selected[-1]].element] if selected else None
    if (
        last_path
        and last_path.tag in HEADING_TAGS
        and scores[last_path] < max(raw_scores.values())
    ):
        selected.pop()  # Drop a trailing heading whose section was filtered out.
    if selected and blocks[selected[0]].element.tag not in HEADING_TAGS:
        headline_indices = [
            i for i in range(selected[0]) if blocks[i].element.tag == "h1"
        ]
        selected = headline_indices[-1:] + selected
    return "\n\n".join(blocks[i].text for i in selected)


def _build_tag_paths(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> dict[Element, _TagPath]:
    """Map each non-boilerplate element to its tag path. A path segment is a tag plus its classes.

    A *region* is a layout container with several blocks. A region without classes gets a unique
    segment, since nothing else would distinguish it from its siblings.
    """
    contents, (root, *descendants) = _summarize_contents(elements, blocks), elements
    headline_parents = {element.parent for element in elements if element.tag == "h1"}
    path_by_element = {root: _TagPath(None, root.tag)}
    path_by_key = {}
    for element in descendants:
        parent = path_by_element.get(element.parent)
        tag = element.tag
        stats = contents[element]
        wraps_article = stats.is_titled and 3 * stats.n_chars > contents[root].n_chars
        if (
            not parent
            or not stats.n_blocks
            or _is_boilerplate(element, parent, wraps_article)
        ):
            continue
        is_article = tag in ("article", "main")
        is_container = tag in ("div", "td", "form") or (
            tag == "section" and stats.is_titled
        )
        is_region = is_article or (is_container and stats.n_blocks > 1)
        is_aside = is_region and not is_article and stats.looks_like_an_aside()
        path_key = (parent, tag, is_aside, element.classes or (is_region and element))
        if path_key not in path_by_key:
            prior = _MAIN_ARTICLE_WEIGHT if stats.is_titled else _ARTICLE_WEIGHT
            path_by_key[path_key] = _TagPath(
                parent,
                tag,
                is_region,
                in_article=parent.in_article or tag == "article",
                under_headline=parent.under_headline
                or (is_region and element in headline_parents),
                is_aside=is_aside if is_region else parent.is_aside,
                prior=max(parent.prior, prior if is_article else 1),
            )
        path_by_element[element] = path_by_key[path_key]
    return path_by_element


def _summarize_contents(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> dict[Element, _Contents]:
    contents = {
        element: _Contents(is_titled=element.tag in ("h1", "main"))
        for element in elements
    }
    for block in blocks:
        contents[block.element].add(
            _Contents(block, 1, len(block.text), block.link_chars)
        )
        element = block.element
        while element and not contents[element].first:
            contents[element].first, element = block, element.parent
    for element in reversed(elements[1:]):
        contents[element.parent].add(contents[element])
    return contents


def _is_boilerplate(element: Element, parent: _TagPath, wraps_article: bool) -> bool:
    """Check the tag and labels for boilerplate markers, ignoring most labels on article wrappers."""
    labels = _MODIFIER_PATTERN.sub("", element.labels)
    markers = ({element.tag} & _BOILERPLATE_TAGS) | (
        _tokenize_labels(labels) & _BOILERPLATE_WORDS
    )
    markers.update(_BOILERPLATE_STEM_PATTERN.findall(labels.lower()))
    if wraps_article:
        markers &= {element.tag, "header", "masthead"} - {"form"}
    if (
        parent.prior > 1
        or _tokenize_labels(f"{labels} {element.parent.labels}") & _ARTICLE_WORDS
    ):
        markers.discard("header")
    return bool(markers) or (
        element.tag == "article" and parent.in_article and not wraps_article
    )


def _tokenize_labels(labels: str) -> set[str]:
    return {word.lower() for word in _LABEL_WORD_PATTERN.findall(labels)}


def _smooth_scores(
    scores: dict[_TagPath, float], outward: float, inward: float
) -> dict[_TagPath, float]:
    """Propagate maximum scores up and down the tree with decay. ``scores`` must list parents first."""
    smoothed, (_, *descendants) = dict(scores), scores
    for path in reversed(descendants):
        within_article = path.parent.in_article or path.parent.under_headline
        decay = outward if path.is_region and not within_article else 1
        smoothed[path.parent] = max(smoothed[path.parent], decay * smoothed[path])
    for path in descendants:
        enters_aside = path.is_aside and path.is_region
        decay = (inward if path.tag == "div" else 1) * (
            _ASIDE_WEIGHT if enters_aside else 1
        )
        smoothed[path] = max(smoothed[path], decay * smoothed[path.parent])
    return smoothed
