"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Generators propose overlapping candidate spans (``pii_candidates``). Boosted trees score each span
by format and context, the scores are calibrated on held-out examples, and a per-kind threshold
selects what to redact. The trees compile to a SQL expression, so inference runs in Spark SQL alone.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.functions.literals import double, literal_at
from tierwise.llm.boosting import (
    Tree,
    find_best_threshold,
    fit_boosted_trees,
    fit_platt_scaling,
    sigmoid,
)
from tierwise.llm.corpus import deduplicate_by_id, texts_by_id, join_decisions
from tierwise.llm.pii_candidates import FEATURES, KINDS, find_candidate_spans
from tierwise.operators.frames import aggregate, extend, project
from tierwise.sources.storage import materialize

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees, their Platt scaling parameters, and a score threshold for each of KINDS."""

    trees: tuple[Tree, ...]
    slope: float
    intercept: float
    thresholds: tuple[float, ...]

    def probability(self) -> str:
        """Return a SQL expression that computes a candidate's PII probability from its features."""
        margin = " + ".join(tree.sql(FEATURES) for tree in self.trees)
        return f"(1 + tanh(({double(self.slope)} * ({margin}) + {double(self.intercept)}) / 2)) / 2"


def fit_span_model(
    annotated: DataFrame,
    max_candidates: int = 100_000,
    num_trees: int = 30,
    max_depth: int = 5,
    recall_weight: float = 2.0,
) -> SpanModel:
    """Train on ``doc_id``, ``text`` and ``spans``, an array of (kind, start, end) structs.

    A candidate is positive if it exactly matches an annotated span; null ``spans`` count as empty.
    At most ``max_candidates`` are sampled by hash. Three quarters of the documents train the trees.
    The rest are held out for calibration and threshold tuning, with recall weighted
    ``recall_weight`` times as heavily as precision.
    """
    annotated = deduplicate_by_id(annotated.select("doc_id", "text", "spans"))
    candidates = find_candidate_spans(annotated).join(annotated.drop("text"), "doc_id")
    match_condition = (
        f"it.kind = {literal_at(KINDS, 'kind')} AND it.start = start AND it.end = end"
    )
    sample = project(
        candidates.orderBy(F.xxhash64("doc_id"), "start", *FEATURES).limit(
            max_candidates
        ),
        *FEATURES,
        label=f"int(coalesce(exists(spans, it -> {match_condition}), false))",
        fold="pmod(xxhash64(doc_id), 4)",
    )
    rows = np.array(sample.collect(), np.int64).reshape(-1, len(FEATURES) + 2)
    features, labels, held_out = rows[:, :-2], rows[:, -2], rows[:, -1] == 0

    trees = tuple(
        fit_boosted_trees(features[~held_out], labels[~held_out], num_trees, max_depth)
    )
    features, labels = features[held_out], labels[held_out]
    margins = sum(tree.values(features) for tree in trees)
    slope, intercept = fit_platt_scaling(margins, labels)
    scores = sigmoid(slope * margins + intercept)
    kinds = features[:, FEATURES.index("kind_number")]
    thresholds = tuple(
        find_best_threshold(scores[kinds == kind], labels[kinds == kind], recall_weight)
        for kind in range(len(KINDS))
    )
    return SpanModel(trees, slope, intercept, thresholds)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return a row per PII span: ``doc_id``, ``kind``, ``start``, ``end``, ``certain``, ``score``.

    Offsets are in code points and the end is exclusive. A span that passes its kind's strict check
    is ``certain`` and always kept. Any other span must score above its kind's threshold and is
    dropped if a selected span contains it. Ties between equal spans go to the certain one, then to
    the higher score.

    Null and empty texts have no spans, and long texts are never truncated. Rows with a null id are
    dropped, and duplicate ids are resolved by keeping the greatest text. Other columns are ignored.
    Empty input produces empty output.
    """
    scored = project(
        find_candidate_spans(texts_by_id(docs)),
        *("doc_id", "kind", "start", "end", "certain"),
        score=model.probability(),
    )
    # Materialize first, or predicate pushdown would inline a feature expression at every tree split.
    selected = materialize(scored).filter(
        f"certain OR score > {literal_at(model.thresholds, 'kind')}"
    )
    order_by = "ORDER BY start, end DESC, certain DESC, score DESC, kind"
    with_prev_max_end = extend(
        selected,
        reach=f"max(end) OVER (PARTITION BY doc_id {order_by} {_PRECEDING_ROWS_FRAME})",
    )
    spans = with_prev_max_end.filter("certain OR reach IS NULL OR end > reach").drop(
        "reach"
    )
    return spans.withColumn("kind", F.expr(literal_at(KINDS, "kind")))


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Texts without spans (nulls
    included) and all other columns are unchanged. Ids are handled as in :func:`find_personal_data`.
    """
    prev_max_end = f"max(end) OVER (PARTITION BY doc_id ORDER BY start, end DESC, kind {_PRECEDING_ROWS_FRAME})"
    edits = aggregate(
        extend(spans, reach=f"coalesce({prev_max_end}, 0)"),
        "doc_id",
        openings="sort_array(collect_list(IF(start >= reach, struct(start, reach, kind), NULL)))",
        tail="max(end)",
    )
    docs_with_edits = join_decisions(docs, edits, "left")
    # UTF-32 is fixed-width, so slicing does not scan the text up to the offset. Each slice is
    # prefixed with a byte order mark so that one in the text itself is not consumed when decoding.
    encoded = extend(
        docs_with_edits, wide="IF(tail IS NULL, NULL, encode(row.text, 'UTF-32'))"
    )
    slice_template = (
        "decode(concat(X'0000FEFF', substr(wide, int(4 * {} + 1), int({}))), 'UTF-32')"
    )
    gap_expr = slice_template.format("it.reach", "4 * (it.start - it.reach)")
    redacted_expr = f"array_join(transform(openings, it -> concat({gap_expr}, '[', upper(it.kind), ']')), '')"
    text_expr = f"IF(tail IS NULL, row.text, concat({redacted_expr}, {slice_template.format('tail', 'length(wide)')}))"
    return encoded.select(
        F.col("row").withField("text", F.expr(text_expr)).alias("row")
    ).select("row.*")
