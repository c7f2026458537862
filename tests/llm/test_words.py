"""Test batched word splitting against a per-text Python reference."""

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import WORD_PATTERN
from tierwise.llm.words import letter_words, split_words, text_slices

TEXTS = st.lists(
    st.none() | st.text("aBÉ中😀1_“\0 \t\n\x0b\x0c\r\x1c\x85\xa0\u0301"), min_size=1
)


def words_by_text(split_fn, texts, max_bytes):
    batch = pa.array(["cut off", *texts], pa.string())[1:]
    word_lists = []
    for batch_slice in text_slices(batch, max_bytes):
        words = split_fn(batch[batch_slice])
        for text_index in range(len(batch[batch_slice])):
            word_lists.append(
                words.distinct.take(words.codes[words.owners == text_index]).to_pylist()
            )
    return word_lists


@settings(deadline=None)
@given(TEXTS, st.integers(1, 40))
def test_splits_words_on_ascii_whitespace(texts, max_bytes):
    expected = [WORD_PATTERN.findall(text or "") for text in texts]
    assert words_by_text(split_words, texts, max_bytes) == expected


@settings(deadline=None)
@given(TEXTS, st.integers(1, 40))
def test_letter_words_returns_lowercase_letter_sequences(texts, max_bytes):
    expected = [regex.findall(r"[\p{L}\p{M}]+", (text or "").lower()) for text in texts]
    assert words_by_text(letter_words, texts, max_bytes) == expected
