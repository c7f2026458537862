"""Bin-pack document pieces into sequences using best-two-fit (Friesen and Langston, 1991).

Each sequence is filled greedily with the longest piece that still fits. If capacity remains, its
shortest piece is swapped for two unpacked pieces whenever that leaves less unused space.

Pieces are sorted by length and assigned round-robin to shards of bounded size, which are packed
independently. Every shard therefore has the same length distribution, and sharding adds about one
sequence in thousands. Repeated copies of a document go to different shards.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.workers import prepare_workers
from tierwise.operators.frames import aggregate, project
from tierwise.operators.running import running_count, with_running_aggregates
from tierwise.sources.storage import materialize


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_shard: int = 16_384
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0. Ties in length are
    broken by id, so the result is deterministic. Duplicate rows are all packed, and null ids are
    allowed. Raises ``ValueError`` if a length is null, below 1 or above the capacity. Existing
    ``sequence_id`` and ``offset`` columns are overwritten; other columns pass through. Empty input
    produces empty output.
    """
    prepare_workers(pieces.sparkSession)
    keyed_pieces = materialize(
        project(pieces, row="struct(*)", key="monotonically_increasing_id()")
    )
    total_count, valid_count = aggregate(
        keyed_pieces,
        total="count(1)",
        fitting=f"count_if(row.length BETWEEN 1 AND {capacity})",
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces do not have 1 to {capacity} tokens"
        )
    num_shards = max(1, math.ceil(total_count / pieces_per_shard))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("rank")
        lengths = shard["length"].to_pylist()
        sequence_indices, offsets = np.empty((2, len(lengths)), np.int64)
        for sequence_index, piece_indices in enumerate(best_two_fit(lengths, capacity)):
            offset = 0
            for piece_index in piece_indices:
                sequence_indices[piece_index], offsets[piece_index] = (
                    sequence_index,
                    offset,
                )
                offset += lengths[piece_index]
        sequence_ids = sequence_indices * num_shards + shard["shard"].to_numpy()
        return pa.table(
            {"key": shard["key"], "sequence_id": sequence_ids, "offset": offsets}
        )

    piece_lengths = keyed_pieces.select("key", "row.doc_id", "row.piece", "row.length")
    ranked = with_running_aggregates(
        piece_lengths, {"rank": running_count()}, ["length", "doc_id", "piece", "key"]
    )
    sharded = project(ranked, "key", "length", "rank", shard=f"rank % {num_shards}")
    assignments = sharded.groupBy("shard").applyInArrow(
        pack_shard, "key long, sequence_id long, offset long"
    )
    row = F.col("row").withField("sequence_id", F.col("sequence_id"))
    row = row.withField("offset", F.col("offset"))
    return (
        keyed_pieces.join(assignments, "key").select(row.alias("row")).select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the pieces' binary ``ids`` per ``sequence_id`` and list their ``offsets``."""
    sorted_pieces_expr = "sort_array(collect_list(struct(offset, ids)))"
    return project(
        aggregate(packed, "sequence_id", pieces=sorted_pieces_expr),
        "sequence_id",
        ids="aggregate(pieces.ids, binary(''), (so_far, ids) -> concat(so_far, ids))",
        offsets="pieces.offset",
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield each packed bin as a list of indices into ``lengths``."""
    unpacked = _UnpackedItems(lengths, capacity)
    while unpacked.lengths:
        bin_items, remaining_capacity = [], capacity
        while length := unpacked.longest_within(remaining_capacity):
            bin_items.append(unpacked.take(length))
            remaining_capacity -= length
        # Never swap out the first item: a long item only gets harder to place later.
        if remaining_capacity and len(bin_items) > 1:
            shortest = lengths[bin_items[-1]]
            pair = unpacked.tightest_pair(remaining_capacity + shortest)
            if sum(pair) > shortest:
                unpacked.put_back(bin_items.pop(), shortest)
                bin_items += map(unpacked.take, pair)
        yield bin_items


class _UnpackedItems:
    """Items that have not been packed yet, indexed by length."""

    def __init__(self, lengths: Sequence[int], capacity: int):
        self._items: list[list[int]] = [[] for _ in range(capacity + 1)]
        for item in reversed(range(len(lengths))):
            self._items[lengths[item]].append(item)
        self.lengths = sorted(set(lengths))

    def longest_within(self, capacity: int) -> int:
        num_fitting = bisect_right(self.lengths, capacity)
        return self.lengths[num_fitting - 1] if num_fitting else 0

    def tightest_pair(self, capacity: int) -> tuple[int, ...]:
        """Return the lengths of the pair that best fills ``capacity``, or ``()`` if none fits."""
        best_pair: tuple[int, ...] = ()
        for short_index, short_length in enumerate(self.lengths):
            long_index = bisect_right(self.lengths, capacity - short_length) - 1
            if long_index < short_index or sum(best_pair) == capacity:
                break
            is_available = (
                long_index > short_index or len(self._items[short_length]) > 1
            )
            if is_available and self.lengths[long_index] + short_length > sum(
                best_pair
            ):
                best_pair = (self.lengths[long_index], short_length)
        return best_pair

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            del self.lengths[bisect_left(self.lengths, length)]
        return self._items[length].pop()

    def put_back(self, item: int, length: int) -> None:
        if not self._items[length]:
            insort(self.lengths, length)
        self._items[length].append(item)
