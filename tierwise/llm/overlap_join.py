"""Size-aware overlap set similarity join (Deng, Tao and Li, 2018).

Two sets share at least k tokens if they have a common subset of size k. Small sets have few
subsets, so they are joined on those. Large sets have too many, so they probe the inverted lists of
their tokens and count matches per set. The size boundary is chosen to minimize the estimated cost.
"""

import logging
import math

from pyspark.sql import DataFrame

from tierwise.llm.skew import with_group_aggregates
from tierwise.operators.frames import aggregate, project, union
from tierwise.sources.storage import materialize

log = logging.getLogger(__name__)


def find_overlapping_pairs(
    postings: DataFrame, min_overlap: int, size_boundary: int | None = None
) -> DataFrame:
    """Return the distinct set pairs (``high`` > ``low``) sharing at least ``min_overlap`` tokens.

    ``postings`` must have distinct rows of ``holder`` (the set id) and ``token``. Sets with at most
    ``size_boundary`` shared tokens count as small. The boundary affects only cost, not the result.
    """
    postings = materialize(with_posting_stats(postings, min_overlap))
    if size_boundary is None:
        size_boundary = choose_size_boundary(postings, min_overlap)
        log.info("Sets of up to %d tokens enumerate their subsets", size_boundary)
    small_set_pairs = _join_by_subsets(
        postings.filter(f"size <= {size_boundary}"), min_overlap
    )
    return union(
        [small_set_pairs, _join_by_inverted_lists(postings, size_boundary, min_overlap)]
    )


def with_posting_stats(postings: DataFrame, min_overlap: int) -> DataFrame:
    """Add each token's ``list_length`` and each set's ``size``, pruning unmatchable postings."""
    with_list_lengths = with_group_aggregates(
        postings, ["token"], "holder", list_length=("sum", "1")
    )
    shared_postings = materialize(with_list_lengths.filter("list_length > 1"))
    with_set_sizes = with_group_aggregates(
        shared_postings, ["holder"], "token", size=("sum", "1")
    )
    return with_set_sizes.filter(f"size >= {min_overlap}")


def choose_size_boundary(postings: DataFrame, min_overlap: int) -> int:
    """Return the set size up to which subset enumeration is the cheaper strategy.

    ``postings`` must come from :func:`with_posting_stats`. A set's scan cost is the total length of
    its inverted lists. A subset's cost is the number of sets containing it, approximated by the
    length of the set's shortest list.
    """
    falling_factorial = " * ".join(f"double(size - {i})" for i in range(min_overlap))
    set_savings = aggregate(
        postings,
        "holder",
        "size",
        saving=f"sum(list_length) - {falling_factorial} / {math.factorial(min_overlap)} * min(list_length)",
    )
    # Four buckets per doubling of the size, so at most a few hundred rows are collected.
    size_buckets = aggregate(
        set_savings, "ceil(4 * log2(size))", top="max(size)", saving="sum(saving)"
    )
    best_boundary = 0
    best_saving = 0.0
    cumulative_saving = 0.0
    for max_size, saving in sorted(size_buckets.select("top", "saving").collect()):
        cumulative_saving += saving
        if cumulative_saving >= best_saving:
            best_boundary = max_size
            best_saving = cumulative_saving
    return best_boundary


def _join_by_subsets(small_postings: DataFrame, min_overlap: int) -> DataFrame:
    subsets = aggregate(
        small_postings, "holder", subset="0L", rest="sort_array(collect_list(token))"
    )
    for _ in range(min_overlap):
        subsets = project(
            subsets.selectExpr("*", "posexplode(rest) AS (place, token)"),
            "holder",
            subset="xxhash64(subset, token)",
            rest="slice(rest, place + 2, size(rest))",
        )
    pairs = project(subsets, "subset", high="holder").join(
        project(subsets, "subset", low="holder"), "subset"
    )
    return pairs.filter("high > low").select("high", "low").distinct()


def _join_by_inverted_lists(
    postings: DataFrame, size_boundary: int, min_overlap: int
) -> DataFrame:
    probes = project(
        postings.filter(f"size > {size_boundary}"), "token", large="holder"
    )
    matches = probes.join(postings, "token").filter(
        f"size <= {size_boundary} OR large > holder"
    )
    pairs = aggregate(matches, "large", "holder", shared="count(1)").filter(
        f"shared >= {min_overlap}"
    )
    return project(pairs, high="greatest(large, holder)", low="least(large, holder)")
