"""Group near-duplicate documents by the exact Jaccard similarity of their word shingles.

1. An inverted index reduces each document to its shared shingles (``shingle_index``).
   Documents with identical sets are collapsed to one representative.
2. Documents that share a hot prefix shingle are bundled around a centre (``bundles``).
3. A size-aware join generates candidate pairs from shared rare shingles: small sets by enumerating
   subsets, large ones by scanning posting lists (``overlap_join``).
4. Each candidate pair is verified on its full sets, and matches form connected components.

No step approximates or truncates, so there are no false negatives.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tierwise.llm.bundles import HOT_KEY_THRESHOLD, compare_bundles, assign_bundles
from tierwise.llm.components import summarize_components
from tierwise.llm.corpus import keeps_only_its_result, texts_by_id, join_decisions
from tierwise.llm.overlap_join import find_overlapping_pairs
from tierwise.llm.shingle_index import AtomSet, ShingleIndex
from tierwise.llm.skew import lookup, with_group_aggregates
from tierwise.llm.words import find_sorted_indices
from tierwise.llm.workers import prepare_workers
from tierwise.operators.frames import project
from tierwise.sources.storage import materialize

_ATOMS_PER_CHUNK = 4096


@keeps_only_its_result
def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    subset_size: int = 2,
    count_links: bool = False,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's min id).

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingles are its distinct
    n-grams of ``width`` words, or its full word sequence if that is shorter. Two documents match if
    their Jaccard similarity is at least ``threshold``, compared in integer arithmetic.
    ``count_links`` adds ``n_links``, the number of direct matches, at the cost of more comparisons
    in large clusters.

    Null, empty and blank texts have no shingles and never match, even with each other. Texts are
    never truncated. Rows with a null id are dropped, and duplicate ids resolve to the maximum
    text. Other columns are ignored; empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    prepare_workers(docs.sparkSession)
    index = ShingleIndex(texts_by_id(docs), width)
    fingerprint_groups = with_group_aggregates(
        index.documents, ["fingerprint"], "id", first=("min", "id"), equals=("sum", "1")
    )
    proxy_exprs = {
        "proxy": "IF(size > 0, first, id)",
        "copies": "IF(size > 0, equals, 1)",
    }
    documents = materialize(project(fingerprint_groups, "id", "size", **proxy_exprs))
    representatives = documents.filter("id = proxy").drop("proxy")
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    edges = materialize(
        _build_similarity_edges(
            index, representatives, threshold_ratio, subset_size, count_links
        )
    )

    components = summarize_components(edges).withColumnRenamed("id", "proxy")
    groups = project(
        lookup(documents, components, ["proxy"], spread_by="id", how="left"),
        doc_id="id",
        n_shingles="size",
        component_id="coalesce(component_id, proxy)",
        n_links="coalesce(n_links, 0) + copies - 1",
    )
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the row with the minimum id per :func:`near_duplicate_groups` group, with all columns."""
    groups = near_duplicate_groups(docs, width, threshold)
    duplicate_ids = groups.filter("doc_id != component_id").select("doc_id")
    return join_decisions(docs, duplicate_ids, "anti").select("row.*")


def _build_similarity_edges(
    index: ShingleIndex,
    representatives: DataFrame,
    threshold: Fraction,
    subset_size: int,
    count_links: bool,
) -> DataFrame:
    """Build edges with the same connected components as the distinct sets' similarity graph."""
    # Non-identical matching sets share i shingles, where i / (i + 1) >= threshold.
    min_shared = (
        math.ceil(threshold / (1 - threshold)) if threshold < 1 else subset_size
    )
    overlap = min(subset_size, min_shared)
    sets = materialize(index.joinable_sets(representatives, threshold, overlap))
    explode_expr = (
        "inline(arrays_zip(tokens, holders, reaches)) AS (token, holders, reach)"
    )
    prefixes = sets.selectExpr("id", "size", "mean_holders", explode_expr)
    # Positional filter: drop a token if too few follow it to match even the smallest set containing
    # it. This prunes documents that share only a template, without comparing them.
    prefixes = with_group_aggregates(
        prefixes, ["token"], "id", smallest=("min", "size")
    )
    prefixes = materialize(prefixes.filter("reach >= smallest"))

    # The document with the most frequent shingles is the likeliest original of its near duplicates.
    hot_postings = project(
        prefixes.filter(f"holders > {HOT_KEY_THRESHOLD}"),
        "id",
        key="token",
        rank="-mean_holders",
    )
    is_match = partial(_meets_jaccard_threshold, threshold)
    # Triangle inequality: sets within half the maximum Jaccard distance of a centre all match.
    is_near_centre = (
        partial(_meets_jaccard_threshold, (1 + threshold) / 2)
        if count_links
        else is_match
    )
    bundles = assign_bundles(sets, hot_postings, is_near_centre)

    postings = project(
        prefixes.join(bundles, "id"), "token", holder="bundle"
    ).distinct()
    return compare_bundles(
        sets, bundles, find_overlapping_pairs(postings, overlap), is_match
    )


def _meets_jaccard_threshold(
    threshold: Fraction, left: Sequence[bytes], right: Sequence[bytes]
) -> np.ndarray:
    """Return a pairwise match mask for encoded sets, intersected by incidence matrix products."""
    left_sizes, left_rows, left_atoms, weights = _stack_encoded_sets(left)
    right_sizes, right_rows, right_atoms, _ = _stack_encoded_sets(right)
    common_atoms = np.intersect1d(left_atoms, right_atoms)
    left_indices = find_sorted_indices(common_atoms, left_atoms)
    right_indices = find_sorted_indices(common_atoms, right_atoms)

    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common_atoms), _ATOMS_PER_CHUNK):
        stop = min(start + _ATOMS_PER_CHUNK, len(common_atoms))
        left_matrix = np.zeros((len(left), stop - start))
        right_matrix = np.zeros((stop - start, len(right)))
        in_chunk = (left_indices >= start) & (left_indices < stop)
        left_matrix[left_rows[in_chunk], left_indices[in_chunk] - start] = weights[
            in_chunk
        ]
        in_chunk = (right_indices >= start) & (right_indices < stop)
        right_matrix[right_indices[in_chunk] - start, right_rows[in_chunk]] = 1
        intersection_sizes += (left_matrix @ right_matrix).astype(np.int64)

    union_sizes = left_sizes[:, None] + right_sizes - intersection_sizes
    return (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )


def _stack_encoded_sets(encoded_sets: Sequence[bytes]) -> tuple[np.ndarray, ...]:
    sizes, atoms, weights = zip(*map(AtomSet.decode, encoded_sets))
    rows = np.repeat(
        np.arange(len(encoded_sets)), [len(set_atoms) for set_atoms in atoms]
    )
    return np.array(sizes), rows, np.concatenate(atoms), np.concatenate(weights)
