"""Recentre anisotropic embeddings, which cluster around a common direction in most models.

Such vectors would all pass the few filters aligned with that direction, causing skew. Shifting the
origin towards them spreads their directions out again. It also widens the angle between similar
pairs, but the increase is bounded per vector and can be offset by using more filters.

The few vectors very close to a heavily shifted origin have no useful bound there. They are matched
with each other in a second view, whose origin has a smaller shift.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tierwise.functions.literals import double
from tierwise.llm.skew import lookup
from tierwise.operators.frames import aggregate, extend, project
from tierwise.sources.storage import materialize

# Every matching pair has at least this cosine similarity in at least one view.
MIN_COSINE = 0.7
# Vector count at which a space's shift is halved; small spaces cannot overload a filter.
HALF_SHIFT_VECTORS = 256
MAX_SHIFT = 0.9


class RecentredView(NamedTuple):
    """Row indices, recentred directions and minimum search cosines for a set of vectors."""

    rows: np.ndarray
    directions: np.ndarray
    cosines: np.ndarray


def dot(left: str, right: str) -> str:
    """Return a SQL expression for the dot product of two arrays."""
    return f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (total, x) -> total + x)"


def with_origins(unit_vectors: DataFrame, threshold: float) -> DataFrame:
    """Add the ``origin`` of each row's ``space`` to rows with an ``id`` and a ``unit`` vector.

    The origin is shifted along the space's mean direction, up to the 25th percentile of the
    vectors' projections onto it. A large duplicate group therefore does not shift it, which would
    only push all other vectors together. A space of almost all duplicates is not shifted either,
    as no origin could spread it out. The shift is capped where more than 5% of the vectors would
    need the second view.
    """
    components = unit_vectors.selectExpr("space", "posexplode(unit) AS (axis, x)")
    # Round so that floating-point summation order does not affect the result.
    means = aggregate(components, "space", "axis", x="round(avg(x), 4)")
    means = aggregate(
        means, "space", mean="sort_array(collect_list(struct(axis, x))).x"
    )
    means = project(
        means, "space", "mean", norm=f"greatest(sqrt({dot('mean', 'mean')}), 1e-9)"
    )
    means = materialize(means)

    cosine_to_mean = f"round({dot('unit', 'mean')} / norm, 2)"
    lower_quartile = "percentile_approx(leaning, 0.25)"
    max_shift = _max_shift_expr("(percentile_approx(leaning, 0.95) + 0.005)", threshold)
    shrinkage = f"count(1) / (count(1) + {HALF_SHIFT_VECTORS})"
    shifts = aggregate(
        extend(
            lookup(unit_vectors, means, ["space"], spread_by="id"),
            leaning=cosine_to_mean,
        ),
        "space",
        shift=f"IF({lower_quartile} < {threshold}, greatest(least({lower_quartile} * {shrinkage}, {max_shift}), 0), 0)",
    )
    origin_expr = "transform(mean, x -> x * shift / norm)"
    origins = materialize(
        project(means.join(shifts, "space"), "space", origin=origin_expr)
    )
    return lookup(unit_vectors, origins, ["space"], spread_by="id")


def iter_recentred_views(
    origins: np.ndarray, unit_vectors: np.ndarray, threshold: float
) -> Iterator[RecentredView]:
    """Yield a view of all vectors, then one with a safe shift for any too close to their origin.

    A pair's cosine is at least the greater of its two bounds, so the first view misses a pair only
    if both vectors are in the second view.
    """
    cosine_floor = min(MIN_COSINE, threshold)
    directions, cosines = _recentre_vectors(origins, unit_vectors, threshold)
    yield RecentredView(
        np.arange(len(unit_vectors)), directions, np.maximum(cosines, cosine_floor)
    )

    shifts = np.linalg.norm(origins, axis=1)
    safe_shift = _safe_shift(threshold)
    fallback_rows = np.flatnonzero((cosines < cosine_floor) & (shifts > safe_shift))
    if len(fallback_rows):
        safe_origins = origins[fallback_rows] * (
            safe_shift / shifts[fallback_rows, None]
        )
        yield RecentredView(
            fallback_rows,
            *_recentre_vectors(safe_origins, unit_vectors[fallback_rows], threshold),
        )


def _safe_shift(threshold: float) -> float:
    """Return the largest origin shift that pushes no matching pair below ``MIN_COSINE``."""
    return min(max(1 - math.sqrt((1 - threshold) / (1 - MIN_COSINE)), 0.0), MAX_SHIFT)


def _max_shift_expr(cosine_to_mean: str, threshold: str) -> str:
    """Return a SQL expression for a vector's largest safe shift, given its cosine to the mean."""
    squared_distance = 2 * (1 - threshold) / (1 - MIN_COSINE**2)
    margin = (
        f"sqrt(greatest(pow({cosine_to_mean}, 2) - 1 + {double(squared_distance)}, 0))"
    )
    safe_shift = double(_safe_shift(threshold))
    return f"least(greatest({cosine_to_mean} - {margin}, {safe_shift}), {double(MAX_SHIFT)})"


def _recentre_vectors(
    origins: np.ndarray, unit_vectors: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's recentred direction and a lower bound on its cosine to any match."""
    shifts = np.linalg.norm(origins, axis=1)
    distances = np.linalg.norm(unit_vectors - origins, axis=1)
    cosine_to_mean = np.clip(
        (unit_vectors * origins).sum(axis=1) / np.maximum(shifts, 1e-9), -1, 1
    )
    # A match is closest to the origin when rotated towards it by the threshold angle.
    rotated_cosines = np.cos(
        np.maximum(np.arccos(cosine_to_mean) - math.acos(threshold), 0)
    )
    min_match_distances = np.sqrt(1 + shifts**2 - 2 * shifts * rotated_cosines)
    # The angle is widest where a ray from the origin is tangent to the ball of matching vectors.
    squared_tangents = distances**2 - 2 * (1 - threshold)
    match_distances = np.maximum(
        min_match_distances, np.sqrt(np.maximum(squared_tangents, 0))
    )
    cosines = (squared_tangents + match_distances**2) / (
        2 * distances * match_distances
    )
    return (unit_vectors - origins) / distances[:, None], np.minimum(cosines, 1)
