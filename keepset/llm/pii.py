"""Detect and redact PII with gradient-boosted trees over high-recall candidates.

Matches of a few strict formats are always redacted. Looser patterns generate many more candidate
spans, which may overlap. The trees score each candidate on its format and context, the scores are
calibrated on a holdout set, and a threshold per PII kind selects the spans to redact.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, xxhash64

from keepset.llm.boosting import (
    BoostedTrees,
    fit_calibration,
    sigmoid,
    threshold_for_precision,
)
from keepset.llm.corpus import unique_column_name
from keepset.llm.pii_candidates import (
    PII_KINDS,
    Span,
    find_candidate_spans,
    find_strict_spans,
    extract_span_features,
)
from keepset.plans.ranking import top_rows

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "certain": pa.bool_(),
        "probability": pa.float64(),
    }
)
_RESULT_TYPE = pa.struct({"spans": pa.list_(_FINDING_TYPE), "redacted": pa.string()})
_RESULT_SCHEMA = (
    "spans array<struct<kind: string, start: int, end: int, certain: boolean,"
    " probability: double>>, redacted string"
)


@dataclass(frozen=True)
class PiiDetector:
    """A trained PII model. Candidates need a probability of at least ``thresholds[kind]``."""

    trees: BoostedTrees
    calibration: tuple[float, float]
    thresholds: Mapping[str, float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        slope, intercept = self.calibration
        return sigmoid(slope * self.trees.margins(features) + intercept)

    def findings(self, text: str) -> list[tuple[str, int, int, bool, float]]:
        """Return all strict spans, plus candidates selected greedily by probability.

        A candidate is skipped if strict spans fully cover it or it overlaps a selected candidate.
        """
        strict_spans = find_strict_spans(text)
        candidates = find_candidate_spans(text)
        findings = [(*span, True, 1.0) for span in strict_spans]
        if candidates:
            strict_mask, selected_mask = np.zeros((2, len(text)), bool)
            for _, start, end in strict_spans:
                strict_mask[start:end] = True
            probs = self.probabilities(extract_span_features(text, candidates))
            for index in np.argsort(-probs, kind="stable"):
                kind, start, end = candidates[index]
                is_new = (
                    not strict_mask[start:end].all()
                    and not selected_mask[start:end].any()
                )
                if is_new and probs[index] >= self.thresholds[kind]:
                    selected_mask[start:end] = True
                    findings.append((kind, start, end, False, float(probs[index])))
        return sorted(
            findings,
            key=lambda finding: (finding[1], PII_KINDS.index(finding[0]), finding[2]),
        )


def train_detector(
    labelled_df: DataFrame, precision: float = 0.95, max_candidates: int = 50_000
) -> PiiDetector:
    """Train a detector on texts fully labelled with ground-truth ``spans`` (kind, start, end).

    Features are extracted in Spark, and the model is fitted on a hash-based sample of at most
    ``max_candidates`` rows. A third of the texts is held out to calibrate the scores and to set
    each kind's threshold to the lowest value that reaches ``precision``, with a floor of 0.5. A
    kind without holdout examples is never selected. Null texts and spans are treated as empty.
    Raises ``ValueError`` unless the training and holdout sets both contain both classes.
    """

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                candidate
                for row in batch.to_pylist()
                for candidate in _label_candidates(**row)
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    holdout_expr = "pmod(xxhash64(text), 3) = 0 AS held_out"
    schema = (
        "draw bigint, held_out boolean, kind string, features binary, label boolean"
    )
    candidates_df = labelled_df.selectExpr(
        "text", "spans", "xxhash64(text) AS draw", holdout_expr
    )
    candidates_df = candidates_df.mapInArrow(featurize_batches, schema)
    sample = top_rows(
        candidates_df, [xxhash64("draw", "features", "label")], max_candidates
    )
    sample = sample.toArrow().sort_by(
        [("draw", "ascending"), ("features", "ascending")]
    )

    labels, is_holdout, kinds = (
        sample[name].to_numpy() for name in ("label", "held_out", "kind")
    )
    if len(set(zip(labels, is_holdout))) < 4:
        raise ValueError("too few examples: both true and false candidates are needed")
    features = np.frombuffer(b"".join(sample["features"].to_pylist()), np.uint8)
    features = features.reshape(len(labels), -1)
    trees = BoostedTrees.fit(features[~is_holdout], labels[~is_holdout])
    calibration = fit_calibration(
        trees.margins(features[is_holdout]), labels[is_holdout]
    )
    probs = PiiDetector(trees, calibration, {}).probabilities(features)

    def fit_threshold(mask: np.ndarray) -> float:
        return threshold_for_precision(probs[mask], labels[mask], precision)

    return PiiDetector(
        trees,
        calibration,
        {k: fit_threshold(is_holdout & (kinds == k)) for k in PII_KINDS},
    )


def _label_candidates(
    text: str | None, spans: list[dict] | None, **carried
) -> Iterator[dict]:
    true_spans = {
        Span(span["kind"], span["start"], span["end"]) for span in spans or () if span
    }
    if candidates := find_candidate_spans(text or ""):
        for span, features in zip(candidates, extract_span_features(text, candidates)):
            yield carried | {
                "kind": span.kind,
                "features": features.tobytes(),
                "label": span in true_spans,
            }


def redact_personal_data(documents: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add the PII ``spans`` found in each ``text`` and a ``redacted`` copy of the text.

    Each span has a kind, start and exclusive end offsets in code points, a ``certain`` flag for
    strict format matches, and a probability. Spans are sorted by start, then in ``PII_KINDS``
    order. In the redacted text, each span is replaced by a placeholder for its kind, such as
    ``[EMAIL]``; overlapping spans are merged into one placeholder.

    Each text is processed in full and independently, without a shuffle, so null ids and duplicate
    rows need no special handling. A null text has no spans and stays null. Ties between candidates
    are broken by generation order. Other columns pass through, but existing ``spans`` and
    ``redacted`` columns are overwritten.
    """

    @arrow_udf(_RESULT_SCHEMA)
    def detect_and_redact(texts: pa.Array) -> pa.Array:
        results = []
        for value in texts:
            findings = detector.findings(text := value.as_py() or "")
            results.append((findings, _redact(text, findings) if findings else None))
        return pa.array(results, _RESULT_TYPE)

    temp_col = unique_column_name(documents, "result")
    scanned_df = documents.withColumn(
        temp_col, detect_and_redact(col("text").cast("string"))
    )
    output_cols = {
        "spans": col(f"{temp_col}.spans"),
        "redacted": coalesce(f"{temp_col}.redacted", "text"),
    }
    return scanned_df.withColumns(output_cols).drop(temp_col)


def _redact(text: str, findings: Sequence[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in findings:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
