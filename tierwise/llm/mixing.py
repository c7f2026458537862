"""Mix sources to target weights using thresholds on a hash of the document id.

A source's target is split into full passes and a remainder. The remainder is filled by sampling the
documents whose hash is below a threshold. A histogram of word counts by source and hash bucket
locates the bucket containing the threshold; only that bucket is refined with finer histograms until
it holds a single document. This avoids sorting documents or collecting sources to the driver.

All budgets use the same hash, so a smaller mix is always a subset of a larger one.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from tierwise.functions.literals import double, literal, literal_at
from tierwise.llm.corpus import (
    WHITE_SPACE,
    keeps_only_its_result,
    deduplicate_by_id,
    join_decisions,
)
from tierwise.llm.skew import lookup
from tierwise.operators.frames import aggregate, extend, project, explode_records, union
from tierwise.operators.running import SortKey, running_count, with_running_aggregates
from tierwise.sources.storage import materialize

HASH_BITS = 60

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightingStrategy = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str, float], others: float = 0.0
) -> WeightingStrategy:
    """Weight sources by name, defaulting to ``others`` for unlisted and null sources."""
    map_entries = ", ".join(
        f"{literal(name)}, {double(weight)}" for name, weight in weights.items()
    )
    lookup_expr = (
        f"try_element_at(CAST(map({map_entries}) AS MAP<STRING, DOUBLE>), source)"
    )
    return lambda sources: extend(
        sources, weight=f"coalesce({lookup_expr}, {double(others)})"
    )


def cyclic_weights(*weights: float) -> WeightingStrategy:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        sort_keys = [SortKey("source", nulls_last=True)]
        ranked = with_running_aggregates(
            materialize(sources), {"rank": running_count()}, sort_keys
        )
        return extend(
            ranked,
            weight=literal_at(map(float, weights), f"int((rank - 1) % {len(weights)})"),
        )

    return assign_weights


@keeps_only_its_result
def plan_mix(
    docs: DataFrame,
    weigh: WeightingStrategy,
    budgets: Sequence[float] = (1.0,),
    max_passes: int = 2,
    seed: int = 0,
    bucket_bits: int = 12,
) -> DataFrame:
    """Return ``size`` (words), ``source_size``, ``target`` and ``copies`` per document and budget.

    Each ``budget`` is a multiple of the corpus word count. It is allocated to sources by weight,
    capped at ``max_passes`` times each source's size; any excess is redistributed to the others. A
    source's sampled word count is within half a document plus half a word of its target.

    Null, empty and blank texts have size 0 and get no copies; texts are never truncated. A null
    ``source`` is treated as its own source. Rows with a null id are dropped, and duplicate ids
    resolve to the maximum text. Other columns are ignored; empty input gives empty output.
    """
    doc_sizes = project(
        deduplicate_by_id(docs.select("doc_id", "text", "source")),
        "doc_id",
        "source",
        source_key="coalesce(concat('=', source), '')",
        size=f"bigint(regexp_count(coalesce(text, ''), {literal(f'[^{WHITE_SPACE}]+')}))",
        draw=f"shiftrightunsigned(xxhash64(bigint(doc_id), 'mix', {seed}), {64 - HASH_BITS})",
    )
    doc_sizes = materialize(doc_sizes)
    sources = materialize(
        weigh(aggregate(doc_sizes, "source_key", "source", source_size="sum(size)"))
    )
    target_exprs = [
        {
            "budget": double(budget),
            "target": _source_target_expr(sources, budget, max_passes),
        }
        for budget in dict.fromkeys(budgets)
    ]
    targets = extend(
        explode_records(sources, target_exprs, keep=["source_key", "source_size"]),
        passes="bigint(rint(target)) DIV greatest(source_size, 1)",
        remainder="bigint(rint(target)) % greatest(source_size, 1)",
    )
    thresholds = _compute_hash_thresholds(
        doc_sizes.filter("size > 0"), targets, bucket_bits
    )
    source_plans = targets.join(thresholds, ["source_key", "budget"], "left")
    return project(
        lookup(doc_sizes, source_plans, ["source_key"], spread_by="doc_id"),
        "doc_id",
        "budget",
        "size",
        "source_size",
        "target",
        copies="int(IF(size > 0, passes + int(draw < threshold), 0))",
    )


def mix_documents(
    docs: DataFrame,
    weigh: WeightingStrategy,
    budget: float = 1.0,
    max_passes: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row, with all its columns, by its ``copies`` count from :func:`plan_mix`."""
    plan = plan_mix(docs, weigh, [budget], max_passes, seed).filter("copies > 0")
    sampled_docs = join_decisions(docs, plan.select("doc_id", "copies"), "inner")
    return sampled_docs.selectExpr("row", "explode(sequence(1, copies))").select(
        "row.*"
    )


def _source_target_expr(sources: DataFrame, budget: float, max_passes: int) -> str:
    """Build the SQL expression for a source's target word count.

    Uses water-filling: raise the words per unit of weight until no more sources reach their cap.
    """
    cap_expr = f"double({max_passes} * source_size)"
    words_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = f"{cap_expr} <= {double(words_per_weight)} * weight"
        stats = aggregate(
            sources,
            full=f"count_if({is_capped})",
            free=f"{double(budget)} * sum(source_size) - sum(IF({is_capped}, {cap_expr}, 0))",
            weight=f"sum(IF({is_capped}, 0, weight))",
        ).first()
        if stats.full == prev_capped_count or not stats.weight:
            return f"least({cap_expr}, {double(words_per_weight)} * weight)"
        words_per_weight = max(words_per_weight, stats.free / stats.weight)
        prev_capped_count = stats.full


def _compute_hash_thresholds(
    docs: DataFrame, targets: DataFrame, bucket_bits: int
) -> DataFrame:
    """Find the hash threshold per source and budget whose word count best matches the remainder."""
    searches = project(targets, "source_key", "budget", "remainder", prefix="0L")
    thresholds, shift = [], HASH_BITS
    while True:
        prefix_shift = shift
        shift = max(shift - bucket_bits, 0)
        bucketed = extend(
            docs,
            prefix=f"shiftright(draw, {prefix_shift})",
            bucket=f"shiftright(draw, {shift})",
        )
        histogram = extend(
            aggregate(
                bucketed,
                "source_key",
                "prefix",
                "bucket",
                words="sum(size)",
                n="count(1)",
            ),
            before="sum(words) OVER (PARTITION BY source_key, prefix ORDER BY bucket) - words",
        )
        boundaries = project(
            histogram.join(searches, ["source_key", "prefix"]).filter(
                "before <= remainder AND remainder < before + words"
            ),
            "source_key",
            "budget",
            "bucket",
            lacking="remainder - before",
            is_final=f"n = 1 OR {shift} = 0",
            threshold=f"shiftleft(bucket + int(2 * lacking > words), {shift})",
        )
        boundaries = materialize(boundaries)
        thresholds.append(
            boundaries.filter("is_final").select("source_key", "budget", "threshold")
        )

        unresolved = boundaries.filter("NOT is_final")
        if unresolved.isEmpty():
            return union(thresholds)
        boundary_docs = bucketed.join(unresolved, ["source_key", "bucket"], "semi")
        docs = materialize(boundary_docs.select("source_key", "draw", "size"))
        searches = project(
            unresolved, "source_key", "budget", remainder="lacking", prefix="bucket"
        )
