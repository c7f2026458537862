"""Inverted index of word shingles that reduces each document to its shared shingles.

A shingle unique to one document cannot be in any intersection, so it only contributes to the set
size. Shingles that occur in exactly the same documents are interchangeable and are merged into one
weighted *atom*. Each document becomes a short list of atoms that yields exact intersection sizes
without shuffling any text. Shingles and atoms are identified by 64-bit hashes, and ``holders`` is
their document frequency.

Postings are shuffled in compressed blocks, one per bucket. A bucket holds about a million postings
regardless of corpus size. A *hot* shingle would skew its bucket, so it is partitioned by document
instead and forms its own atom. When there are so many buckets that blocks would hold only a few
postings, the shuffle takes two hops, each with a fan-out of the square root of the bucket count.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from tierwise.llm.skew import shuffle_partitions
from tierwise.llm.words import (
    concat_ranges,
    hash_words,
    find_sorted_indices,
    run_starts,
    split_words,
    text_slices,
)
from tierwise.operators.frames import aggregate, extend
from tierwise.sources.storage import materialize

POSTINGS_PER_BUCKET = 1_000_000
MAX_BUCKETS_PER_HOP = 16_384
# Caps the broadcast at 16 MB. Hot shingles beyond this limit are indexed as regular shingles.
MAX_HOT_SHINGLES = 1 << 20

_LONG = pa.int64()
_STATS_SCHEMA = pa.schema(
    {
        "id": _LONG,
        "size": _LONG,
        "fingerprint": pa.binary(),
        "shingle": _LONG,
        "holders": _LONG,
    }
)
_BLOCKS_SCHEMA = pa.schema({"bucket": pa.int32(), "bytes": _LONG, "block": pa.binary()})
_SETS_SCHEMA = pa.schema(
    {
        "id": _LONG,
        "size": _LONG,
        "copies": _LONG,
        "item": pa.binary(),
        "mean_holders": pa.float64(),
        "tokens": pa.list_(_LONG),
        "holders": pa.list_(_LONG),
        "reaches": pa.list_(_LONG),
    }
)

# Constants of the SplitMix64 and Park-Miller generators.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_PRIME, _MULTIPLIER = 2_147_483_647, 48_271


class AtomSet(NamedTuple):
    """A document's shingle count, its shared atoms and their weights."""

    size: int
    atoms: np.ndarray
    weights: np.ndarray

    def encoded(self) -> bytes:
        """Serialize the set for storage in a binary column."""
        return np.concatenate(
            [[self.size], self.atoms, self.weights], dtype="<i8"
        ).tobytes()

    @classmethod
    def decode(cls, item: bytes) -> "AtomSet":
        """Deserialize a set produced by :meth:`encoded`."""
        values = np.frombuffer(item, "<i8")
        return cls(int(values[0]), *values[1:].reshape(2, -1))


class _ShuffleRoute(NamedTuple):
    """Routes rows with ``columns`` fields to the bucket computed by ``destination``.

    If ``span`` is above 1, buckets are grouped into ranges of that size, and rows first go to an
    intermediate bucket in their destination's range.
    """

    columns: int
    destination: Callable[..., np.ndarray]
    span: int

    def send(self, sender_id: int, *columns: np.ndarray) -> pa.Table:
        span_ids = self.destination(*columns) // self.span
        return _pack_bucket_blocks(
            span_ids * self.span + sender_id % self.span, *columns
        )

    def arrivals(self, blocks: DataFrame) -> GroupedData:
        def forward_blocks(table: pa.Table) -> pa.Table:
            columns = _unpack_blocks(table, self.columns)
            return _pack_bucket_blocks(self.destination(*columns), *columns)

        if self.span > 1:
            blocks = _group_by_bucket(blocks).applyInArrow(
                forward_blocks, blocks.schema
            )
        return _group_by_bucket(blocks)


class ShingleIndex:
    """Shingle index over texts with unique ids. Construction computes statistics in one pass."""

    def __init__(self, texts: DataFrame, width: int):
        self._texts, self._width = texts, width

        def compute_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ids, doc_indices, shingles in _shingle_batches(batches, width):
                yield from _count_shingles(ids, doc_indices, shingles)

        stats_df = materialize(
            texts.mapInArrow(compute_stats, from_arrow_schema(_STATS_SCHEMA))
        )
        #: One row per document: ``id``, and the ``size`` and ``fingerprint`` of its shingle set.
        self.documents = stats_df.where("id IS NOT NULL").select(
            "id", "size", "fingerprint"
        )

        n_postings = aggregate(self.documents, total="sum(size)").first().total or 0
        spark = texts.sparkSession
        self._buckets = max(
            shuffle_partitions(spark), math.ceil(n_postings / POSTINGS_PER_BUCKET)
        )
        repeated_df = aggregate(
            stats_df.where("id IS NULL"), "shingle", holders="sum(holders)"
        )
        hot_df = repeated_df.where(
            f"holders >= {max(64, n_postings // self._buckets // 16)}"
        )
        hot_df = hot_df.orderBy(hot_df.holders.desc(), "shingle").limit(
            MAX_HOT_SHINGLES
        )
        columns = hot_df.toArrow().sort_by("shingle").columns
        self._hot = spark.sparkContext.broadcast(
            [column.to_numpy() for column in columns]
        )

    def joinable_sets(
        self, candidates: DataFrame, threshold: Fraction, overlap: int
    ) -> DataFrame:
        """Return the candidates that share enough shingles to reach ``threshold``.

        ``candidates`` has the columns ``id``, ``size`` and ``copies``. Each result row adds the
        encoded :class:`AtomSet` (``item``), the mean document frequency (``mean_holders``), and
        the set's prefix: ``tokens`` for its rarest shingles, with their document frequencies
        (``holders``). Two different sets at or above the threshold share ``overlap`` prefix
        tokens, and the size bounds (``reaches``) of those tokens are at least the other set's size.
        """
        width = self._width
        n_buckets = self._buckets
        hot = self._hot
        span = math.isqrt(n_buckets) if n_buckets > MAX_BUCKETS_PER_HOP else 1

        def assign_buckets(ids: np.ndarray, shingles: np.ndarray) -> np.ndarray:
            bucket = shingles % n_buckets
            is_hot = find_sorted_indices(hot.value[0], shingles) >= 0
            bucket[is_hot] = _bucket_for_ids(ids[is_hot], n_buckets)
            return bucket

        posting_route = _ShuffleRoute(2, assign_buckets, span)
        atom_route = _ShuffleRoute(
            4, lambda ids, *_: _bucket_for_ids(ids, n_buckets), span
        )

        def emit_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            for ids, doc_indices, shingles in _shingle_batches(batches, width):
                yield from posting_route.send(
                    partition_id, ids[doc_indices], shingles
                ).to_batches()

        def build_atoms(blocks: pa.Table) -> pa.Table:
            shared = _shared_atoms(
                *_unpack_blocks(blocks, posting_route.columns), *hot.value
            )
            return atom_route.send(blocks["bucket"][0].as_py(), *shared)

        def build_sets(blocks: pa.Table, documents: pa.Table) -> pa.Table:
            rows = _unpack_blocks(blocks, atom_route.columns)
            sets = _build_prefix_sets(rows, documents, threshold, overlap)
            return pa.Table.from_pylist(list(sets), _SETS_SCHEMA)

        schema = from_arrow_schema(_BLOCKS_SCHEMA)
        atoms = posting_route.arrivals(
            self._texts.mapInArrow(emit_postings, schema)
        ).applyInArrow(build_atoms, schema)
        bucket_expr = (
            f"int(pmod(id, {_PRIME}) * {_MULTIPLIER} % {_PRIME} % {n_buckets})"
        )
        cogrouped = atom_route.arrivals(atoms).cogroup(
            _group_by_bucket(extend(candidates, bucket=bucket_expr))
        )
        return cogrouped.applyInArrow(build_sets, from_arrow_schema(_SETS_SCHEMA))


def _group_by_bucket(rows: DataFrame) -> GroupedData:
    """Group by bucket, assigning buckets to partitions round-robin since hashing would skew them."""
    return rows.repartitionById(
        shuffle_partitions(rows.sparkSession), "bucket"
    ).groupBy("bucket")


def _bucket_for_ids(ids: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return the bucket that collects each document's atoms."""
    return ids % _PRIME * _MULTIPLIER % _PRIME % n_buckets


def _mix_hash(values: np.ndarray) -> np.ndarray:
    bits = values.view(np.uint64) + _GOLDEN
    bits = (bits ^ (bits >> 30)) * _MIX_1
    bits = (bits ^ (bits >> 27)) * _MIX_2
    return (bits ^ (bits >> 31)).view(np.int64)


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the ids and the distinct (document index, shingle) pairs for each slice of texts."""
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            ids = batch["doc_id"][chunk].to_numpy()
            words = split_words(pc.ascii_lower(batch["text"][chunk]))
            lengths = np.bincount(words.owners, minlength=len(ids))

            # Zero-pad each text so that one shorter than the shingle width still fills a window.
            starts = np.cumsum(lengths + width) - (lengths + width)
            padded = np.zeros(len(words.codes) + width * len(ids), np.uint64)
            padded[concat_ranges(starts, lengths)] = hash_words(words.distinct)[
                words.codes
            ]
            windows = np.zeros(len(padded) - width + 1, np.uint64)
            for offset in range(width):
                windows *= _GOLDEN
                windows += padded[offset : offset + len(windows)]

            counts = np.maximum(lengths - width + 1, lengths > 0)
            shingles = _mix_hash(windows[concat_ranges(starts, counts)])
            for start, stop in pairwise([0, *np.cumsum(counts).tolist()]):
                shingles[start:stop].sort()
            doc_indices = np.repeat(np.arange(len(ids)), counts)
            distinct = run_starts(doc_indices, shingles)
            yield ids, doc_indices[distinct], shingles[distinct]


def _count_shingles(
    ids: np.ndarray, doc_indices: np.ndarray, shingles: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a statistics row per document, then one per shingle found in several of them."""
    sizes = np.bincount(doc_indices, minlength=len(ids))
    bounds = pairwise([0, *np.cumsum(sizes).tolist()])
    fingerprints = [xxh3_128_digest(shingles[start:stop]) for start, stop in bounds]
    nulls = pa.nulls(len(ids))
    yield pa.record_batch(
        [ids, sizes, fingerprints, nulls, nulls], schema=_STATS_SCHEMA
    )

    distinct, doc_freqs = np.unique(shingles, return_counts=True)
    repeated = [distinct[doc_freqs > 1], doc_freqs[doc_freqs > 1]]
    nulls = pa.nulls(len(repeated[0]))
    yield pa.record_batch([nulls, nulls, nulls, *repeated], schema=_STATS_SCHEMA)


def _pack_bucket_blocks(
    bucket: np.ndarray, ids: np.ndarray, *columns: np.ndarray
) -> pa.Table:
    """Pack rows into one compressed block per bucket. Ids are delta-encoded to compress better."""
    sort_keys = bucket.astype(np.min_scalar_type(bucket.max(initial=0)))
    order = np.argsort(sort_keys, kind="stable")
    starts = run_starts(sort_keys[order])
    codec, sizes, blocks = pa.Codec("zstd", 1), [], []
    for start, stop in pairwise([*starts.tolist(), len(order)]):
        rows = np.array(
            [column[order[start:stop]] for column in (ids, *columns)], "<i8"
        )
        rows[0, 1:] -= rows[0, :-1]
        sizes.append(rows.nbytes)
        blocks.append(codec.compress(rows, asbytes=True))
    return pa.table([bucket[order[starts]], sizes, blocks], schema=_BLOCKS_SCHEMA)


def _unpack_blocks(blocks: pa.Table, columns: int) -> np.ndarray:
    """Decompress the blocks into a single array of shape (columns, rows)."""
    codec = pa.Codec("zstd")
    chunks = [np.empty((columns, 0), "<i8")]
    for size, block in zip(blocks["bytes"].to_pylist(), blocks["block"].to_pylist()):
        rows = np.frombuffer(codec.decompress(block, size), "<i8").reshape(columns, -1)
        np.cumsum(rows[0], out=rows[0])
        chunks.append(rows)
    return np.concatenate(chunks, axis=1)


def _shared_atoms(
    ids: np.ndarray,
    shingles: np.ndarray,
    hot_shingles: np.ndarray,
    hot_doc_freqs: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Reduce a bucket's postings to (document id, atom, document frequency, weight) rows."""
    order = np.argsort(shingles)
    ids, shingles = ids[order], shingles[order]
    starts = run_starts(shingles)
    lengths = np.diff(starts, append=len(shingles))
    # An atom's hash is derived from its document ids, so it is the same in every bucket.
    atoms = np.add.reduceat(_mix_hash(ids), starts)
    doc_freqs = lengths.copy()
    hot_idx = find_sorted_indices(hot_shingles, shingles[starts])
    is_hot = hot_idx >= 0
    atoms[is_hot], doc_freqs[is_hot] = (
        hot_shingles[hot_idx[is_hot]],
        hot_doc_freqs[hot_idx[is_hot]],
    )

    shared = np.flatnonzero(doc_freqs > 1)
    ids = ids[concat_ranges(starts[shared], lengths[shared])]
    shingle_idx = np.repeat(shared, lengths[shared])
    return _sum_atom_weights(
        ids, atoms[shingle_idx], doc_freqs[shingle_idx], np.ones_like(ids)
    )


def _sum_atom_weights(
    ids: np.ndarray, atoms: np.ndarray, holders: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sum the weights per (document id, atom) and return the rows sorted by that key."""
    order = np.lexsort((atoms, ids))
    starts = run_starts(ids[order], atoms[order])
    first = order[starts]
    return (
        ids[first],
        atoms[first],
        holders[first],
        np.add.reduceat(weights[order], starts),
    )


def _build_prefix_sets(
    rows: np.ndarray, documents: pa.Table, threshold: Fraction, overlap: int
) -> Iterator[dict]:
    atom_doc_ids, atoms, doc_freqs, weights = _sum_atom_weights(*rows)
    ids, sizes, copies = (
        documents[name].to_numpy() for name in ("id", "size", "copies")
    )
    starts, stops = (
        np.searchsorted(atom_doc_ids, ids, side) for side in ("left", "right")
    )
    cum_weights = np.concatenate([[0], np.cumsum(weights)])
    numerator, denominator = threshold.as_integer_ratio()
    min_shared = -(-sizes * numerator // denominator)
    # How many of a document's shared shingles may be missing from a matching document.
    slack = cum_weights[stops] - cum_weights[starts] - min_shared

    for i in np.flatnonzero((slack >= 0) & (sizes > 0)):
        doc_slice = slice(starts[i], stops[i])
        by_freq = doc_slice.start + np.argsort(doc_freqs[doc_slice], kind="stable")
        prefix_remaining = (
            slack[i] + overlap - (np.cumsum(weights[by_freq]) - weights[by_freq])
        )
        # The first shingles common to two sets are among the first few shingles of their atoms.
        token_counts = np.clip(
            np.minimum(prefix_remaining, weights[by_freq]), 0, overlap
        )
        max_shared = min_shared[i] - 1 - concat_ranges(-prefix_remaining, token_counts)
        yield {
            "id": ids[i],
            "size": sizes[i],
            "copies": copies[i],
            "item": AtomSet(sizes[i], atoms[doc_slice], weights[doc_slice]).encoded(),
            "mean_holders": float(
                weights[doc_slice] @ (doc_freqs[doc_slice] / sizes[i])
            ),
            "tokens": concat_ranges(atoms[by_freq], token_counts),
            "holders": np.repeat(doc_freqs[by_freq], token_counts),
            "reaches": max_shared * (numerator + denominator) // numerator - sizes[i],
        }
