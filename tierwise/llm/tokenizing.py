"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import struct
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import batched, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from tierwise.llm.words import TokenizedWords, split_words, text_slices
from tierwise.llm.workers import prepare_workers
from tierwise.operators.frames import project

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_BYTES = 4
# Approximate number of words whose token ids each worker caches (about 90 MB).
WORD_CACHE_SIZE = 600_000

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize documents into pieces of at most ``max_length`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and the binary
    ``ids``. Each document ends with ``eos_id``. Only documents longer than ``max_length`` are
    split, into full pieces and a remainder. ``by_word`` encodes each distinct word once, which is
    several times faster. It requires an uncased tokenizer that drops whitespace and splits both on
    whitespace and between letters and punctuation.

    A null or empty text yields only ``eos_id``, and texts are never truncated. Every row is a
    separate document, even with a null or duplicate id, so all repeats in a data mix are packed.
    Other columns are ignored. Empty input produces empty output.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = spark.sparkContext.broadcast(_Encoder(tokenizer_json))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = encoder.value.word_by_word if by_word else encoder.value.text_by_text
        for batch in batches:
            for chunk in (batch[rows] for rows in text_slices(batch["text"])):
                rows = []
                for doc_id, ids in zip(
                    chunk["doc_id"].to_pylist(), encode(chunk["text"])
                ):
                    ids += _pack_ids([eos_id])
                    for piece, start in enumerate(
                        range(0, len(ids) // ID_BYTES, max_length)
                    ):
                        piece_ids = ids[
                            start * ID_BYTES : (start + max_length) * ID_BYTES
                        ]
                        rows.append(
                            (
                                doc_id,
                                piece,
                                start,
                                len(piece_ids) // ID_BYTES,
                                piece_ids,
                            )
                        )
                yield pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)

    texts = project(docs, "text", doc_id="bigint(doc_id)")
    return texts.mapInArrow(tokenize_partition, from_arrow_schema(_PIECE_SCHEMA))


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _concat_word_ids(words: TokenizedWords, ids: pa.Array, n_texts: int) -> pa.Array:
    """Concatenate the packed token ids of the words in each text."""
    offsets = np.searchsorted(words.owners, np.arange(n_texts + 1)).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, ids.take(words.codes)), b"")


class _Encoder:
    """Encodes texts as packed token ids. Once broadcast, it stays on a worker until the next job."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._known: dict[str, bytes] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark allocates one core per task, so the tokenizer should not start its own threads.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def text_by_text(self, texts: pa.Array) -> list[bytes]:
        return self._encoded(texts.fill_null("").to_pylist())

    def word_by_word(self, texts: pa.Array) -> list[bytes]:
        words = split_words(texts)
        spaced = pc.replace_substring_regex(
            words.distinct, "([a-z])([.,;:!?])", r"\1 \2"
        )
        parts = split_words(spaced)
        word_ids = _concat_word_ids(
            parts, self._looked_up(parts.distinct), len(words.distinct)
        )
        return _concat_word_ids(words, word_ids, len(texts)).to_pylist()

    def _looked_up(self, words: pa.Array) -> pa.Array:
        is_alpha = pc.ascii_is_alpha(words).to_numpy(zero_copy_only=False)
        words = pc.if_else(is_alpha, pc.ascii_lower(words), words).to_numpy(
            zero_copy_only=False
        )
        ids = np.fromiter(map(self._known.get, words), object, len(words))
        is_cache_miss = np.equal(ids, None)
        # Normalization and pre-tokenization dominate the cost, and all-letter ASCII words need neither.
        fast_path = is_cache_miss & is_alpha
        slow_path = is_cache_miss & ~is_alpha
        tokenized = map(self._tokenizer.model.tokenize, words[fast_path])
        ids[fast_path] = np.fromiter(
            (_pack_ids([t.id for t in tokens]) for tokens in tokenized), object
        )
        ids[slow_path] = np.fromiter(self._encoded(words[slow_path]), object)
        self._remember(zip(words[is_cache_miss], ids[is_cache_miss]))
        return pa.array(ids, pa.binary())

    def _remember(self, entries: Iterable[tuple[str, bytes]]) -> None:
        """Cache entries. When full, evict the newer half, as frequent words tend to appear early."""
        if len(self._known) >= WORD_CACHE_SIZE:
            self._known = dict(islice(self._known.items(), WORD_CACHE_SIZE // 2))
        self._known.update(entries)

    def _encoded(self, texts: Iterable[str]) -> list[bytes]:
        return [
            _pack_ids(encoding.ids)
            for batch in batched(texts, 256)
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        ]
