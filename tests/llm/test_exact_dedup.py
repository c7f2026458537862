"""Test exact deduplication against a dictionary-based reference implementation."""

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_ID_TEXTS,
    collect_by_id,
    documents,
)
from tierwise.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups

TEXTS = {
    **dict(
        enumerate(
            [None, "", " \t\n\x0b\x0c\r", "a b", "ab", "b a", "A b", "a\u00a0b", "a\tb"]
        )
    ),
    **{
        -(2**63): "é 😀",
        2**63 - 1: "é😀 ",
        20: "long " * 400_000,
        21: "long" * 400_000,
    },
    **{100 + i: "hot" + " " * (i % 7) for i in range(900)},
}


def test_groups_match_brute_force(spark):
    assert collect_by_id(
        exact_duplicate_groups(documents(spark, TEXTS))
    ) == brute_force.find_exact_groups(TEXTS)


@pytest.mark.parametrize("salts", [1, 2])
def test_hash_collisions_do_not_merge_groups(spark, salts):
    groups_df = exact_duplicate_groups(
        documents(spark, TEXTS), salts, digest="length(content) % 2"
    )
    expected = {
        doc_id: group[:3]
        for doc_id, group in brute_force.find_exact_groups(TEXTS).items()
    }
    assert collect_by_id(groups_df.drop("digest")) == expected


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    docs = documents(spark, EDGE_CASE_ID_ROWS)
    assert collect_by_id(exact_duplicate_groups(docs)) == brute_force.find_exact_groups(
        EDGE_CASE_ID_TEXTS
    )
    assert collect_by_id(drop_exact_duplicates(docs)) == collect_by_id(
        documents(spark, {1: "same", 3: None})
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicate_groups(documents(spark, [])).isEmpty()
