"""PII detection: loose patterns generate candidate spans, and gradient-boosted trees classify them.

Spans in a standard format are always reported. Every other candidate is scored on its format and
context, and is accepted if it meets the threshold for its kind, which is calibrated on held-out
examples. Scanning is a single pass over the texts with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asklake.llm.boosting import BoostedTrees, fit_boosted_trees
from asklake.llm.corpus import text_or_empty
from asklake.llm.expressions import with_struct_fields
from asklake.llm.pii_candidates import (
    ADDRESS_HINT_PATTERN,
    KINDS,
    NUMBER_HINT_PATTERN,
    CandidateFinder,
    Span,
)

MAX_CANDIDATES = 50_000
HOLDOUT_MODULUS = 4
SCORING_BATCH_SIZE = 4_096

LABELLED_SCHEMA = "draw long, kind string, real boolean, features array<double>"
FINDINGS_TYPE = (
    "array<struct<kind string, start long, end long, standard boolean, score double>>"
)
FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "standard": pa.bool_(),
        "score": pa.float64(),
    }
)

Finding = tuple[str, int, int, bool, float]


@dataclass(frozen=True)
class PiiModel:
    """A candidate classifier and its score threshold for each PII kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def fit_pii_model(
    examples: DataFrame,
    min_precision: float = 0.98,
    max_candidates: int = MAX_CANDIDATES,
) -> PiiModel:
    """Fit the model on ``text, spans`` rows, where ``spans`` lists the true ``kind, start, end``.

    Candidates are generated and labelled on the executors, and at most ``max_candidates`` are
    collected to the driver. Candidates from a quarter of the texts form the holdout set. Each kind
    gets the lowest threshold, 0.5 or above, that reaches ``min_precision`` on that set.
    """
    labelled = (
        examples.select(
            text_or_empty().alias("text"), "spans", F.xxhash64("text").alias("draw")
        )
        .mapInArrow(_label_candidates, LABELLED_SCHEMA)
        .orderBy("draw", "features", "real")
        .limit(max_candidates)
        .toArrow()
    )
    text_hashes, kinds, labels = (
        labelled[name].to_numpy() for name in ("draw", "kind", "real")
    )
    is_holdout = text_hashes % HOLDOUT_MODULUS == 0
    if is_holdout.all():
        raise ValueError("The examples hold too few candidates to fit on.")
    features = np.stack(labelled["features"].to_numpy())
    trees = fit_boosted_trees(features[~is_holdout], labels[~is_holdout])
    scores = trees.probabilities(features)
    masks = {kind: is_holdout & (kinds == kind) for kind in KINDS}
    thresholds = {
        kind: _find_score_threshold(scores[m], labels[m], min_precision)
        for kind, m in masks.items()
    }
    return PiiModel(trees, thresholds)


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add a ``pii`` column of ``kind, start, end, standard, score`` spans, sorted by kind and start.

    Offsets are in code points, with an exclusive end. Standard spans score 1 and may overlap across
    kinds. Among overlapping candidates the highest-scoring one is kept, with ties broken by the
    earliest start.

    Each row is scanned independently and in full, so duplicate rows get identical results regardless
    of id. A null or empty text has no spans. An existing ``pii`` column is replaced.
    """

    @F.arrow_udf(FINDINGS_TYPE)
    def detect_pii(texts: pa.Array) -> pa.Array:
        findings = dict(_scan_texts(texts, model))
        return pa.array(
            [findings.get(row, []) for row in range(len(texts))],
            pa.list_(FINDING_ARROW_TYPE),
        )

    return with_struct_fields(docs, F.struct(detect_pii(text_or_empty()).alias("pii")))


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each span detected by ``find_pii`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share one placeholder. A null text stays null. ``n_chars``, if present, is
    recomputed where the text changed. All rows and all other columns are preserved.
    """

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        redacted = {
            row: _redact(texts[row].as_py(), findings)
            for row, findings in _scan_texts(texts, model)
        }
        return pa.array(map(redacted.get, range(len(texts))), pa.string())

    redacted_text = redact_texts(text_or_empty())
    updated_columns = [F.coalesce(redacted_text, "text").alias("text")]
    if "n_chars" in docs.columns:
        updated_columns.append(
            F.coalesce(F.length(redacted_text), "n_chars").alias("n_chars")
        )
    return with_struct_fields(docs, F.struct(*updated_columns))


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    finder = CandidateFinder()
    for batch in batches:
        rows = [
            {
                "draw": example["draw"],
                "kind": span.kind,
                "real": span._asdict() in (example["spans"] or []),
                "features": list(map(float, finder.features(example["text"], span))),
            }
            for example in batch.to_pylist()
            for span in finder.candidates(example["text"])
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _find_score_threshold(
    scores: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in (0.5, *np.unique(scores[scores > 0.5])):
        accepted_labels = labels[scores >= threshold]
        if accepted_labels.sum() >= min_precision * len(accepted_labels):
            return float(threshold)
    return np.inf


def _scan_texts(
    texts: pa.Array, model: PiiModel
) -> Iterator[tuple[int, list[Finding]]]:
    """Yield the row index and findings of each text that contains PII."""
    finder = CandidateFinder()
    has_address, has_number = (
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
        for pattern in (ADDRESS_HINT_PATTERN, NUMBER_HINT_PATTERN)
    )
    row_matches, feature_batch, scores = [], [], []
    for row in np.flatnonzero(has_address | has_number).tolist():
        text = texts[row].as_py()
        kinds = tuple(
            k for k in KINDS if (has_address if k == "email" else has_number)[row]
        )
        candidates = finder.candidates(text, kinds)
        row_matches.append(
            (row, len(text), list(finder.standard_spans(text, kinds)), candidates)
        )
        for span in candidates:
            feature_batch.append(finder.features(text, span))
            if len(feature_batch) == SCORING_BATCH_SIZE:
                scores += model.trees.probabilities(np.array(feature_batch)).tolist()
                feature_batch = []
    if feature_batch:
        scores += model.trees.probabilities(np.array(feature_batch)).tolist()

    score_iter = iter(scores)
    for row, n_chars, standard, candidates in row_matches:
        scored = zip(candidates, score_iter)
        accepted = [
            (span, score)
            for span, score in scored
            if score >= model.thresholds[span.kind]
        ]
        if standard or accepted:
            yield row, _select_findings(n_chars, standard, accepted)


def _select_findings(
    n_chars: int, standard: list[Span], accepted: list[tuple[Span, float]]
) -> list[Finding]:
    """Return all standard spans, plus candidates selected greedily by descending score.

    A candidate is skipped if standard spans fully cover it or it overlaps a selected candidate.
    """
    standard_mask, selected_mask = np.zeros((2, n_chars), bool)
    findings = [(*span, True, 1.0) for span in standard]
    for span in standard:
        standard_mask[span.start : span.end] = True
    for span, score in sorted(accepted, key=lambda pair: (-pair[1], pair[0].start)):
        span_slice = slice(span.start, span.end)
        if not standard_mask[span_slice].all() and not selected_mask[span_slice].any():
            selected_mask[span_slice] = True
            findings.append((*span, False, score))
    return sorted(
        findings, key=lambda finding: (KINDS.index(finding[0]), *finding[1:3])
    )


def _redact(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(
        findings, key=lambda finding: (finding[1], -finding[2])
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
