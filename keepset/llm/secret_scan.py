"""Incremental secret scanning, with a ledger so that no rule scans the same content twice.

Each file version is content-addressed by the SHA-256 of its text, its *blob*. The ledger records
which rule versions have scanned each blob and the offsets of their findings. It never stores the
secrets themselves.
"""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    expr,
    length,
    lit,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from keepset.functions.text import quoted
from keepset.plans.joins import prefilter_by_bitmap, salted_join
from keepset.plans.storage import materialize
from keepset.sources.folders import list_completed_outputs

_LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: int, end: int>>"


@dataclass(frozen=True)
class SecretRule:
    """A Java regex whose leftmost, non-overlapping matches are reported as findings of one kind.

    A match is dropped if its capture ``group`` is shorter than ``min_length``. The pattern must not
    produce empty matches.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Return the rule's fingerprint. Any change to the rule makes it rescan all blobs."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus the published formats of some common credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule("url_password", r"://[^\s/:@]{1,64}:[^\s/@]{3,128}@"),
)


@dataclass(frozen=True)
class SecretLedger:
    """A scan ledger in ``folder``. Each scan appends a subfolder, which is read once complete."""

    spark: SparkSession
    folder: str

    def entries(self) -> DataFrame:
        """Return one row per blob and scan, with the ``rules`` that ran and their ``findings``."""
        scan_paths = [
            f"{self.folder}/{name}"
            for name in list_completed_outputs(self.spark, self.folder)
        ]
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(*scan_paths)

    def scan(
        self,
        versions_df: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ) -> DataFrame:
        """Scan the (blob, rule) pairs missing from the ledger and report findings for every row.

        ``keys`` are the columns that identify where a ``text`` came from, such as path and commit.
        The result has the key columns, ``blob`` in hex, and ``spans`` (kind, start, end) sorted by
        start and then by rule order. Offsets are zero-based code points, and ends are exclusive.

        Every input row is returned, including rows with null or duplicate keys. A null text is
        treated as empty, and texts of any length are scanned in full. Other columns are ignored.
        Only built-in functions are used.
        """
        if not rules or {"blob", "spans"} & {key.lower() for key in keys}:
            raise ValueError(
                "a scan needs a rule, and no key may be named blob or spans"
            )
        text = coalesce(col("text").cast("string"), lit(""))
        blobs_df = versions_df.select(
            struct(*map(quoted, keys)).alias("place"),
            xxhash64(*map(quoted, keys)).alias("copy"),
            unhex(sha2(text, 256)).alias("blob"),
            text.alias("text"),
        )
        locations_df = materialize(blobs_df.drop("text"), "blob-places")

        # Read each blob from a single location so its duplicates don't skew one task. A bitmap
        # prefilter on those locations drops nearly all scanned or duplicate texts before the shuffle.
        pending_df = materialize(self._unseen(locations_df, rules), "unseen-blobs")
        unscanned_df = prefilter_by_bitmap(
            blobs_df, pending_df, "xxhash64(blob, copy)"
        ).join(pending_df, ["blob", "copy"])
        _scan_blobs(unscanned_df, rules).write.parquet(
            f"{self.folder}/scan-{uuid.uuid4().hex}"
        )

        report_df = salted_join(locations_df, self._spans(rules), ["blob"], "left")
        return report_df.selectExpr(
            "place.*", "lower(hex(blob)) AS blob", "coalesce(spans, array()) AS spans"
        )

    def _unseen(
        self, locations_df: DataFrame, rules: Sequence[SecretRule]
    ) -> DataFrame:
        """Return the blobs that need scanning, each with its pending rules and one copy to read."""
        scanned_df = (
            self.entries()
            .groupBy("blob")
            .agg(expr("flatten(collect_list(rules)) AS done"))
        )
        blobs_df = (
            locations_df.groupBy("blob")
            .agg(F.min("copy").alias("copy"))
            .join(scanned_df, "blob", "left")
        )
        pending_rules = array_except(
            _rule_versions(rules), expr("coalesce(done, array())")
        )
        return blobs_df.select("blob", "copy", pending_rules.alias("rules")).filter(
            "size(rules) > 0"
        )

    def _spans(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Return each blob's spans for the given rule versions, omitting blobs with no findings."""
        findings_df = self.entries().selectExpr("blob", "inline(findings)")
        findings_df = findings_df.withColumn(
            "number", array_position(_rule_versions(rules), col("rule"))
        )
        sorted_spans = sort_array(collect_set(struct("start", "number", "end")))
        kinds = lit([rule.kind for rule in rules])

        def label_span(span: Column) -> Column:
            kind = element_at(kinds, span["number"].cast("int")).alias("kind")
            return struct(kind, span["start"].alias("start"), span["end"].alias("end"))

        spans = transform(sorted_spans, label_span).alias("spans")
        return findings_df.filter("number > 0").groupBy("blob").agg(spans)


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return lit([rule.version for rule in rules])


def _scan_blobs(blobs_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan blobs into ledger entries. End offsets are a running sum of gap and match lengths."""
    matches = concat(*map(_find_rule_matches, dict.fromkeys(rules))).alias("matches")
    scanned_df = blobs_df.select("blob", "rules", matches).dropDuplicates(["blob"])
    exploded_df = scanned_df.selectExpr("blob", "rules", "inline_outer(matches)")
    match_window = Window.partitionBy("blob", "rule").orderBy("number")
    offsets_df = exploded_df.withColumn(
        "end", expr("sum(gap + length)").over(match_window).cast("int")
    )
    findings_expr = (
        "collect_list(IF(counts, struct(rule, end - length AS start, end), NULL))"
    )
    return offsets_df.groupBy("blob", "rules").agg(
        expr(findings_expr).alias("findings")
    )


def _find_rule_matches(rule: SecretRule) -> Column:
    """Return each match's length, the gap before it, and whether it meets ``min_length``.

    The array is empty if the rule has already scanned the blob.
    """
    pattern = lit(rule.pattern)
    parts = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, rule.group).alias("value"),
    )

    def build_match_struct(part: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule"),
            index.alias("number"),
            length(part["gap"]).alias("gap"),
            length(part["match"]).alias("length"),
            (length(part["value"]) >= rule.min_length).alias("counts"),
        )

    should_scan = array_contains("rules", rule.version) & col("text").rlike(
        rule.pattern
    )
    return when(should_scan, transform(parts, build_match_struct)).otherwise(array())
