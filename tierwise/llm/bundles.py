"""Candidate verification for similarity joins where a group may have millions of near duplicates.

Items that share a blocking key are candidates. Items under a hot key are not compared pairwise:
each is compared with one representative item, its centre. Items close to a centre form a *tight*
bundle, which needs no further internal comparisons, and the rest form a *loose* bundle. An item
with no hot key is a singleton tight bundle. The join then pairs bundles and compares each pair
exactly, in tiles of bounded size that emit one row per item instead of one per matching pair.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tierwise.llm.skew import lookup, shuffle_partitions, with_group_aggregates
from tierwise.operators.frames import aggregate, extend, project, union
from tierwise.sources.storage import materialize

# A key is hot if more than this many items share it.
HOT_KEY_THRESHOLD = 16
TILE_ITEMS = 256
TILE_BYTES = 4 * 1024 * 1024
# Loose items are reassigned to new centres while any loose bundle exceeds LOOSE_TILES tiles, for
# at most BUNDLING_ROUNDS rounds in total. Any remaining loose items are compared in tiles.
LOOSE_TILES = 4
BUNDLING_ROUNDS = 4

# Takes two lists of encoded items and returns a boolean matrix marking the similar pairs.
PairPredicate = Callable[[Sequence[bytes], Sequence[bytes]], np.ndarray]

_LINKS_SCHEMA = pa.schema({"id": pa.int64(), "other": pa.int64(), "links": pa.int64()})


class _TileJoinRow(NamedTuple):
    """An item in a tile join: ``meeting`` is the join key, ``is_guest`` marks the probe side."""

    meeting: int
    is_guest: bool
    same_bundle: bool
    id: int
    copies: int
    item: bytes


def assign_bundles(
    items: DataFrame, hot_postings: DataFrame, is_close: PairPredicate
) -> DataFrame:
    """Return each item's ``id`` and ``bundle``, a struct of members, tiles, centre and tight.

    ``items`` has ``id``, the encoded ``item``, and the number of ``copies`` it represents. The
    output column ``fellows`` sums ``copies`` over the other members of the bundle.
    ``hot_postings`` has one row (``id``, ``key``, ``rank``) per item and hot key. Each key's
    representative is the item with the lowest rank, with ties broken by lowest id.
    """
    assigned, pending = [], hot_postings
    for rounds_left in reversed(range(BUNDLING_ROUNDS)):
        assignments = materialize(_assign_centres(items, pending, is_close))
        loose = assignments.where("NOT tight")
        loose_sizes = aggregate(loose, "centre", tiles=f"count(1) / {TILE_ITEMS}")
        if not rounds_left or loose_sizes.where(f"tiles > {LOOSE_TILES}").isEmpty():
            assigned.append(assignments)
            break
        assigned.append(assignments.where("tight"))
        pending = hot_postings.join(loose, "id", "semi")

    all_items = project(
        project(items, "id", "copies", bytes="length(item)").join(
            union(assigned), "id", "left"
        ),
        "id",
        "copies",
        "bytes",
        centre="coalesce(centre, id)",
        tight="coalesce(tight, true)",
    )
    totals = {
        "members": ("sum", "1"),
        "load": ("sum", "bytes"),
        "crowd": ("sum", "copies"),
    }
    with_totals = with_group_aggregates(all_items, ["centre", "tight"], "id", **totals)
    # Keep tiles small until two bundles produce enough tile pairs to occupy all tasks.
    min_tiles = f"least(members / {2 * HOT_KEY_THRESHOLD}, 2 * sqrt({shuffle_partitions(items.sparkSession)}))"
    num_tiles = f"least(members, ceil(greatest({min_tiles}, members / {TILE_ITEMS}, load / {TILE_BYTES})))"
    bundle_expr = f"struct(members, {num_tiles} AS tiles, centre, tight)"
    return materialize(
        project(with_totals, "id", bundle=bundle_expr, fellows="crowd - copies")
    )


def _assign_centres(
    items: DataFrame, hot_postings: DataFrame, is_close: PairPredicate
) -> DataFrame:
    @F.arrow_udf("boolean")
    def is_close_udf(members: pa.Array, centres: pa.Array) -> pa.Array:
        pairs = zip(members.to_pylist(), centres.to_pylist())
        return pa.array(
            [is_close([member], [centre]).item() for member, centre in pairs],
            pa.bool_(),
        )

    with_leaders = with_group_aggregates(
        hot_postings, ["key"], "id", leader=("min", "struct(rank, id)")
    )
    assignments = aggregate(with_leaders, "id", centre="min(leader).id").join(
        items.select("id", "item"), "id"
    )
    paired = lookup(
        assignments, project(items, centre="id", centre_item="item"), ["centre"], "id"
    )
    return paired.select(
        "id", "centre", is_close_udf("item", "centre_item").alias("tight")
    )


def compare_bundles(
    items: DataFrame, bundles: DataFrame, pairs: DataFrame, is_linked: PairPredicate
) -> DataFrame:
    """Compare all items across the distinct bundle ``pairs`` and within each loose bundle.

    ``pairs`` has the bundle columns ``high`` and ``low``. Each output row connects ``id`` to
    ``other`` and carries a partial ``links`` count; in total, each link is counted once per
    endpoint. Members of a tight bundle are connected to its centre and count as mutually linked.
    """
    loose = (
        bundles.where("NOT bundle.tight AND bundle.members > 1")
        .select("bundle")
        .distinct()
    )
    pairs = union([pairs, project(loose, high="bundle", low="bundle")])
    # Repartition to distribute a large bundle's build tiles before exploding the probe tiles.
    build_tiles = extend(pairs, high_tile="explode(sequence(0, high.tiles - 1))")
    build_tiles = materialize(build_tiles.repartition("high", "high_tile"))
    tile_pairs = extend(build_tiles, low_tile="explode(sequence(0, low.tiles - 1))")

    join_keys = ["high", "high_tile", "low_tile"]
    build_side = project(
        tile_pairs.select(*join_keys).distinct(),
        "*",
        is_guest="false",
        bundle="high",
        tile="high_tile",
    )
    probe_side = project(
        tile_pairs, *join_keys, is_guest="true", bundle="low", tile="low_tile"
    )
    tiled = extend(bundles, tile="pmod(xxhash64(id), bundle.tiles)")
    join_input = (
        union([build_side, probe_side])
        .join(tiled, ["bundle", "tile"])
        .join(items.select("id", "copies", "item"), "id")
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys, "is_guest")
    )
    join_input = extend(
        join_input,
        meeting=f"xxhash64({', '.join(join_keys)})",
        same_bundle="bundle = high",
    )

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            _TileJoinRow(*row)
            for batch in batches
            for row in zip(*batch.to_pydict().values())
        )
        groups = (group for _, group in groupby(rows, attrgetter("meeting")))
        links = (
            row for group in groups for row in _block_nested_loop_join(group, is_linked)
        )
        for chunk in batched(links, 10_000):
            yield pa.record_batch(list(zip(*chunk)), schema=_LINKS_SCHEMA)

    verified_edges = join_input.select(*_TileJoinRow._fields).mapInArrow(
        join_partition, from_arrow_schema(_LINKS_SCHEMA)
    )
    centre_edges = project(
        bundles.where("bundle.tight"), "id", other="bundle.centre", links="fellows"
    )
    return union([verified_edges, centre_edges.where("id != other OR links > 0")])


def _block_nested_loop_join(
    rows: Iterable[_TileJoinRow], is_linked: PairPredicate
) -> Iterator[tuple[int, int, int]]:
    """Buffer the build rows, which must come first, and stream the probe rows a tile at a time."""
    build_rows, probe_rows, probe_bytes = [], [], 0
    for row in rows:
        if not row.is_guest:
            build_rows.append(row)
            continue
        probe_rows.append(row)
        probe_bytes += len(row.item)
        if len(probe_rows) >= TILE_ITEMS or probe_bytes >= TILE_BYTES:
            yield from _find_tile_links(build_rows, probe_rows, is_linked)
            probe_rows, probe_bytes = [], 0
    yield from _find_tile_links(build_rows, probe_rows, is_linked)


def _find_tile_links(
    build_rows: list[_TileJoinRow],
    probe_rows: list[_TileJoinRow],
    is_linked: PairPredicate,
) -> Iterator[tuple[int, int, int]]:
    """Yield each linked item's id, the minimum id in its local component, and its link count."""
    if not build_rows or not probe_rows:
        return
    build_ids, probe_ids = (
        np.array([row.id for row in side]) for side in (build_rows, probe_rows)
    )
    linked = is_linked(
        [row.item for row in build_rows], [row.item for row in probe_rows]
    )
    # A pair within one bundle appears in both orders, so keep only one of them.
    linked &= (build_ids[:, None] > probe_ids) | [
        not row.same_bundle for row in probe_rows
    ]

    build_roots = build_ids
    probe_roots = probe_ids
    previous_roots = None
    while previous_roots is None or (build_roots != previous_roots).any():
        previous_roots = build_roots
        neighbour_roots = np.where(linked, build_roots[:, None], probe_roots).min(
            axis=0
        )
        probe_roots = np.minimum(probe_roots, neighbour_roots)
        build_roots = np.where(linked, probe_roots, build_roots[:, None]).min(axis=1)

    build_links = linked @ [row.copies for row in probe_rows]
    probe_links = [row.copies for row in build_rows] @ linked
    for side in (
        (build_ids, build_roots, build_links),
        (probe_ids, probe_roots, probe_links),
    ):
        yield from (row for row in zip(*(column.tolist() for column in side)) if row[2])
