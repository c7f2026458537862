"""Split batches of texts into words within a task.

Words repeat heavily, so each batch is dictionary-encoded as its distinct words plus one code per
occurrence. Expensive per-word operations then run once per distinct word in the batch.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 4 * 1024 * 1024

# Translation table that maps ASCII non-letters to a space and leaves all other bytes unchanged.
_LETTER_BYTES = np.array(
    [b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint8
)


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words in reading order: ``distinct[codes[i]]`` is in text ``owners[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each ending once its total reaches ``max_bytes``."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(texts):
        limit = end_offsets[start] - sizes[start] + max_bytes
        stop = min(len(texts), int(np.searchsorted(end_offsets, limit)) + 1)
        yield slice(start, stop)
        start = stop


def split_words(texts: pa.Array) -> TokenizedWords:
    """Split texts on ASCII whitespace. A null text yields no words."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return TokenizedWords(
        encoded.dictionary,
        codes[non_empty],
        pc.list_parent_indices(lists).to_numpy()[non_empty],
    )


def letter_words(texts: pa.Array) -> TokenizedWords:
    """Extract lowercased words consisting of letters and combining marks."""
    lower = pc.utf8_lower(texts.fill_null("")).cast(pa.string())
    spaced = pc.replace_substring_regex(lower, r"[^\x00-\x7F\pL\pM]", " ")
    _, offsets, data = spaced.buffers()
    letters = pa.py_buffer(_LETTER_BYTES[np.frombuffer(data, np.uint8)])
    return split_words(pa.StringArray.from_buffers(len(spaced), offsets, letters))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count into one array."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def find_sorted_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)
