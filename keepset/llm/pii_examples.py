"""Generate labelled training data by inserting synthetic values into text sampled from a corpus.

All values are random. They only mimic the format of PII or of non-PII hard negatives.
"""

import random
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from keepset.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    PII_KINDS,
    NON_PII_KEYWORDS,
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)
from keepset.plans.ranking import top_rows

# Placeholders: # is a digit, ! a digit from 2 to 8, ~ a hex digit, ^ a word and ? a check digit.
# These templates are PII unless the context indicates otherwise.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "^ [at] ^ [dot] com",
        "^.^(at)^.org",
        "^ at ^ dot net",
        "^##[at]^.de",
        "^ @ ^.com",
    ),
    "ip": (
        "2001:db8:~~~~:~~~~:~~~:~~~~:~~:~~~~",
        "fe80::~~~~:~~~:~~~~",
        "2a0#:~~~::~",
        "1#.!#.#.1##",
        "1##.1##.1##.!#",
        "!#.!#.1##.1##",
        "1##[.]!#[.]#[.]!#",
    ),
    "card": (
        "4##############?",
        "5### #### #### ###?",
        "4###-####-####-###?",
        "37## ###### ####?",
        "4###.####.####.###?",
        "5##############?",
        "6011###########?",
        "4###########?",
    ),
    "phone": (
        "(!##) !##-####",
        "(!##)!##-####",
        "!##-!##-####",
        "!##.!##.####",
        "1-!##-!##-####",
        "+1 (!##) !##-####",
        "+1 !## !## ####",
        "+1-!##-!##-####",
        "+!# !### #### ###",
        "+!#!#########",
        "0!# #### ####",
        "0! ## ## ## ##",
        "0!##/#######",
    ),
    "ssn": ("!##-!#-###!", "1##-#!-!###", "0!#-!#-#!##"),
    "iban": (
        "DE?? #### #### #### #### ##",
        "ES??####################",
        "GB?? BANK #### #### #### ##",
        "FR?? #### #### #### #### #### ###",
        "NL??BANK##########",
    ),
}
# These templates are PII only when preceded by a context keyword for their kind.
_AMBIGUOUS_TEMPLATES = {
    "phone": ("!##!######", "!## !## ####", "0!########"),
    "ssn": ("!##!####!", "1## !# ###!"),
    "birth_date": ("19##-0!-1#", "0!/1#/19##", "1#.0!.200#", "!/!/19##", "20##-11-2!"),
}
# Hard negatives: these templates are never PII.
_NON_PII_TEMPLATES = (
    "978##########",
    "1#:!#:!#",
    "17###########",
    "9###############",
    "1#.!##.3##.9##",
    "1### 1### 2### 2###",
    "#.#.#.#.#",
    "##-!##-!##-####-##",
    "9##-00-####",
    "XY##ABCD########",
    "^ at ^.^",
    "3.##########",
    "0.#########",
    "~~:~~:~~:~~:~~:~~",
    "!##-!#-####-###",
)
_CONNECTORS = (" ", ": ", " is ", " no. ", " number ", " on ", " me at ")
_PLACEHOLDERS = {"#": "0123456789", "!": "2345678", "~": "0123456789abcdef"}

_PREFIX_CHARS = 200
_WORD_PATTERN = re.compile(r"[^\W\d_]{1,20}[.,]?")
_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"


def generate_synthetic_examples(
    documents: DataFrame, count: int = 4000, sample_size: int = 200
) -> DataFrame:
    """Deterministically generate ``count`` rows of ``text`` with ground-truth ``spans``.

    Filler words between the synthetic values come from the prefixes of ``sample_size`` documents.
    """
    prefixes_df = documents.selectExpr(
        f"left(string(text), {_PREFIX_CHARS}) AS text"
    ).dropna()
    sample = (
        top_rows(prefixes_df, [xxhash64("text")], sample_size)
        .toArrow()["text"]
        .to_pylist()
    )
    filler_words = sorted(
        word for text in sample for word in _WORD_PATTERN.findall(text)
    ) or ["and"]
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = (
                _generate_example(random.Random(seed), filler_words)
                for seed in batch["id"].to_pylist()
            )
            texts, spans = zip(*examples)
            yield pa.record_batch(
                {"text": texts, "spans": pa.array(spans, pa.list_(span_type))}
            )

    return documents.sparkSession.range(count).mapInArrow(generate_batches, _SCHEMA)


def _generate_example(
    rng: random.Random, filler_words: Sequence[str]
) -> tuple[str, list[Span]]:
    text, spans = "", []
    for _ in range(3):
        prefix, template, kind = _sample_template(rng)
        text += " ".join(
            [*rng.choices(filler_words, k=rng.choice([0, 6, 8, 10])), prefix]
        )
        value = _fill_template(rng, template)
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + rng.choice([" ", " ", ". ", ", ", "\n"])
    return text, spans


def _sample_template(rng: random.Random) -> tuple[str, str, str | None]:
    """Sample a context prefix, a value template and its PII kind (None for a negative example)."""
    kind = rng.choice([*PII_KINDS, "phone", "phone"])
    unambiguous = _UNAMBIGUOUS_TEMPLATES.get(kind, ())
    ambiguous = _AMBIGUOUS_TEMPLATES.get(kind, ())
    pii_prefix, non_pii_prefix = (
        rng.choice(keywords) + rng.choice(_CONNECTORS)
        for keywords in (CONTEXT_KEYWORDS[kind], NON_PII_KEYWORDS)
    )
    template = rng.choice([*unambiguous, *ambiguous])
    random_value = rng.random()
    if random_value < 0.25:
        return pii_prefix, template, kind
    if random_value < 0.6:
        return "", template, kind if template in unambiguous else None
    if random_value < 0.75 and "?" in template:
        return rng.choice(["", non_pii_prefix]), template.replace("?", "#"), None
    if random_value < 0.75 and ambiguous:
        return (
            non_pii_prefix,
            rng.choice([*ambiguous, "!##-!##-####", "!##-!#-###!"]),
            None,
        )
    return rng.choice(["", "", non_pii_prefix]), rng.choice(_NON_PII_TEMPLATES), None


def _fill_template(rng: random.Random, template: str) -> str:
    value = re.sub(
        r"[#!~]", lambda match: rng.choice(_PLACEHOLDERS[match[0]]), template
    )
    value = re.sub(
        r"\^", lambda _: "".join(rng.choices("aeiklmnorsu", k=rng.randint(3, 9))), value
    )
    if "??" in value:
        return value.replace(
            "??", f"{98 - iban_remainder(value.replace('??', '00')):02}"
        )
    candidates = (value.replace("?", digit) for digit in _PLACEHOLDERS["#"])
    return next(
        (number for number in candidates if passes_luhn(extract_digits(number))), value
    )
