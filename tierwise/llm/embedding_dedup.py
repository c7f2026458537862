"""Near-duplicate detection for embeddings using spherical-cap filters.

Each vector is recentred (``recentring``) and list-decoded to all of its matching filters
(``cap_filters``). Vectors are joined on their filters, and each candidate pair is verified on the
original vectors in double precision. Vectors sharing a hot filter are first assigned to a centre
(``bundles``). By the triangle inequality, those within half the threshold angle of the centre are
all mutually linked, so their links are counted without being enumerated.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tierwise.llm.bundles import HOT_KEY_THRESHOLD, compare_bundles, assign_bundles
from tierwise.llm.cap_filters import CapFilters
from tierwise.llm.components import summarize_components
from tierwise.llm.corpus import keeps_only_its_result, deduplicate_by_id
from tierwise.llm.recentring import dot, iter_recentred_views, with_origins
from tierwise.llm.skew import lookup
from tierwise.llm.workers import prepare_workers
from tierwise.operators.frames import aggregate, extend, project, union
from tierwise.sources.storage import materialize

_COMPARABLE = """label IS NOT NULL
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))
    AND exists(embedding, x -> x != 0)"""
_MAX_VALUES_PER_CHUNK = 1 << 18
# Prevents rounding error from accepting a vector just outside half the threshold angle.
_EPSILON = 1e-9


@keeps_only_its_result
def embedding_groups(
    embeddings: DataFrame, threshold: float = 0.93, recall: float = 0.995, seed: int = 0
) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the group's minimum id) and ``kept`` for each
    vector. Only rows with the same ``label`` and ``embedding`` dimension can be linked. A pair at
    ``threshold`` is found with probability ``recall``, a more similar pair with higher probability,
    and a pair below it is never linked. Results are deterministic for a given ``seed``.

    Rows with a null label, or a vector that is null, empty, zero or has a null or non-finite
    component, are never linked. Identical vectors with different ids are linked. Rows with a null
    id are dropped, and duplicate ids keep the greatest vector. Other columns are ignored, and empty
    input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1)")
    prepare_workers(embeddings.sparkSession)
    projected = project(embeddings, "label", "embedding", vec_id="bigint(vec_id)")
    rows = deduplicate_by_id(projected, "vec_id", "embedding")
    unit_vectors = materialize(_unit_vectors(rows))
    space_sizes = aggregate(
        unit_vectors, "space", vectors="count(1)", dimension="max(size(unit))"
    )
    max_sizes = aggregate(
        space_sizes, vectors="max(vectors)", dimension="max(dimension)"
    ).first()
    filters = CapFilters.tuned(
        *(size or 1 for size in max_sizes), threshold, recall, seed
    )

    schema = "id long, space long, item binary, filters array<long>"
    items = with_origins(unit_vectors, threshold).mapInArrow(
        partial(_assign_filters, filters, threshold), schema
    )
    items = extend(materialize(items), copies="1L")
    filter_matches = items.selectExpr("id", "space", "explode(filters) AS passed")
    filter_matches = project(filter_matches, "id", key="xxhash64(space, passed)")
    shared_keys = aggregate(filter_matches, "key", holders="count(1)").filter(
        "holders > 1"
    )
    postings = materialize(lookup(filter_matches, shared_keys, ["key"], spread_by="id"))

    hot_postings = project(
        postings.filter(f"holders > {HOT_KEY_THRESHOLD}"), "id", "key", rank="0"
    )
    half_angle_cos = math.sqrt((1 + threshold) / 2) + _EPSILON
    bundles = assign_bundles(
        items, hot_postings, partial(_meets_cosine_threshold, half_angle_cos)
    )
    bundle_keys = postings.join(bundles, "id").select("key", "bundle").distinct()
    candidates = project(bundle_keys, "key", high="bundle").join(
        project(bundle_keys, "key", low="bundle"), "key"
    )
    pairs = candidates.filter("high > low").select("high", "low").distinct()
    edges = compare_bundles(
        items, bundles, pairs, partial(_meets_cosine_threshold, threshold)
    )

    self_loops = project(rows, id="vec_id", other="vec_id", links="0L")
    groups = summarize_components(materialize(union([self_loops, edges])))
    return groups.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id = component_id AS kept"
    )


def _unit_vectors(rows: DataFrame) -> DataFrame:
    """L2-normalise the comparable vectors. Only vectors in the same ``space`` are compared."""
    comparable = project(
        rows.filter(_COMPARABLE),
        id="vec_id",
        space="xxhash64(label, size(embedding))",
        vector="CAST(embedding AS ARRAY<DOUBLE>)",
    )
    divide_template = (
        "zip_with({0}, array_repeat({1}, size({0})), (x, divisor) -> x / divisor)"
    )
    # Scale by the maximum absolute value first so the sum of squares cannot overflow or underflow.
    scaled = divide_template.format(
        "vector", "greatest(array_max(vector), -array_min(vector))"
    )
    normalised = divide_template.format("scaled", f"sqrt({dot('scaled', 'scaled')})")
    return extend(comparable, scaled=scaled, unit=normalised).select(
        "id", "space", "unit"
    )


def _assign_filters(
    filters: CapFilters, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialise each unit vector and attach the filters it matches once recentred on its origin."""
    chunk_size = max(1, _MAX_VALUES_PER_CHUNK // (filters.blocks * filters.block_width))
    for batch in batches:
        dimensions = pc.list_value_length(batch["unit"]).to_numpy()
        for dimension in np.unique(dimensions):
            group = batch.filter(pa.array(dimensions == dimension))
            for chunk in (
                group.slice(start, chunk_size)
                for start in range(0, len(group), chunk_size)
            ):
                unit_vectors = chunk["unit"].flatten().to_numpy().reshape(-1, dimension)
                origins = chunk["origin"].flatten().to_numpy().reshape(-1, dimension)
                yield pa.record_batch(
                    {
                        "id": chunk["id"],
                        "space": chunk["space"],
                        "item": [
                            vector.tobytes() for vector in unit_vectors.astype("<f8")
                        ],
                        "filters": _find_matching_filters(
                            filters, origins, unit_vectors, threshold
                        ),
                    }
                )


def _find_matching_filters(
    filters: CapFilters, origins: np.ndarray, unit_vectors: np.ndarray, threshold: float
) -> pa.Array:
    """Return each vector's matching filter ids: even for the first view, odd for the second."""
    rows, filter_ids = [], []
    for parity, view in enumerate(
        iter_recentred_views(origins, unit_vectors, threshold)
    ):
        code_counts = filters.codes_for(view.cosines, tuned_for=threshold)
        for code in range(code_counts.max()):
            active_indices = np.flatnonzero(code_counts > code)
            matched_indices, directions = filters.decode(
                view.directions[active_indices], code
            )
            rows.append(view.rows[active_indices[matched_indices]])
            filter_ids.append(
                2 * (directions + code * filters.book_words**filters.blocks) + parity
            )
    rows = np.concatenate(rows)
    order = np.argsort(rows, kind="stable")
    offsets = np.searchsorted(rows[order], np.arange(len(unit_vectors) + 1))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.concatenate(filter_ids)[order]
    )


def _meets_cosine_threshold(
    cosine: float, left: Sequence[bytes], right: Sequence[bytes]
) -> np.ndarray:
    left_vectors, right_vectors = (
        np.frombuffer(b"".join(side), "<f8").reshape(len(side), -1)
        for side in (left, right)
    )
    return left_vectors @ right_vectors.T >= cosine
