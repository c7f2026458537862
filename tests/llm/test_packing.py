"""Test that tokenizing, chunking and packing round-trip exactly and nearly fill each sequence."""

import math
import random
import zlib
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import documents, generate_words
from tierwise.llm.corpus import resolve_vocabulary_path
from tierwise.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from tierwise.llm.queries import TOKENIZER, packed_sequences
from tierwise.llm.tokenizing import tokenize_documents
from tierwise.operators.frames import literal_table


def compute_expected_pieces(rows, capacity, tokenizer_file=TOKENIZER):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(tokenizer_file))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            yield doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes()


def count_gapless_sequences(placements, capacity):
    placements = sorted(placements, key=lambda row: (row.sequence_id, row.offset))
    sequences = [
        list(rows) for _, rows in groupby(placements, lambda row: row.sequence_id)
    ]
    for rows in sequences:
        *offsets, total_length = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and total_length <= capacity
    return len(sequences)


def test_sample_corpus_packs_close_to_lower_bound(spark, sample_corpus, sample_texts):
    placements = packed_sequences(spark, sample_corpus).collect()
    expected = [
        (*row[:4], zlib.crc32(row[4]))
        for row in compute_expected_pieces(sample_texts.items(), 2048)
    ]
    assert sorted(row[:5] for row in placements) == sorted(expected)
    lower_bound = math.ceil(sum(row.length for row in placements) / 2048)
    assert count_gapless_sequences(placements, 2048) <= lower_bound + 1


@pytest.mark.parametrize(
    ("file", "by_word"), [(TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_texts_round_trip_through_sequences(spark, file, by_word):
    rng = random.Random(3)
    fragments = [
        *"aBΣİß'sd1.! \t\n\x0b\x1c\x85\u00a0\u2003\u0301😀中\0",
        "<|endoftext|>",
        "'ll",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(300)]
    texts += [
        None,
        "",
        "a " * 63,
        "a " * 64,
        " ".join(generate_words(30_000, 1)),
        "x" * 20_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (1000, "twice"), (1000, "twice")]

    pieces_df = tokenize_documents(
        documents(spark, rows), resolve_vocabulary_path(file), 64, 0, by_word
    )
    packed_df = pack_pieces(pieces_df, 64, pieces_per_shard=300)
    placements = packed_df.collect()
    count_gapless_sequences(placements, 64)
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    unpacked_pieces = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in placements
    ]
    assert sorted(unpacked_pieces, key=repr) == sorted(
        compute_expected_pieces(rows, 64, file), key=repr
    )


def test_two_pieces_replace_the_shortest_when_they_fit_more_tightly():
    # Greedy packing would need three bins: 4 + 4, 3 + 3 + 3, and 3.
    lengths = [4, 4, 3, 3, 3, 3]
    assert [
        [lengths[item] for item in bin_items] for bin_items in best_two_fit(lengths, 10)
    ] == [[4, 3, 3]] * 2


@given(st.lists(st.integers(1, 30), max_size=80))
def test_every_item_is_packed_once_and_no_bin_overflows(lengths):
    bins = list(best_two_fit(lengths, 30))
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(lengths))
    )
    assert all(0 < sum(lengths[item] for item in bin_items) <= 30 for bin_items in bins)


def test_packing_ignores_row_order_and_handles_column_name_collisions(spark):
    pieces_df = spark.range(500).selectExpr(
        "id AS doc_id",
        "0 AS piece",
        "1 + id % 7 AS length",
        "'a' AS key",
        "'b' AS offset",
    )
    baseline, repartitioned = (
        sorted(pack_pieces(df, 10, 100).collect())
        for df in (pieces_df, pieces_df.repartition(5))
    )
    assert baseline == repartitioned and {row.key for row in baseline} == {"a"}
    count_gapless_sequences(baseline, 10)


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    empty_df = tokenize_documents(
        documents(spark, []), resolve_vocabulary_path(TOKENIZER), 8, 0
    )
    assert pack_pieces(empty_df, 8).isEmpty()
    invalid_df = literal_table(
        spark, [(1, 0, 9), (2, 0, None)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(invalid_df, 8)
