"""Test that each pipeline stage correctly transforms the output of the previous stage."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_words
from tierwise.llm.corpus import read_table
from tierwise.sources.storage import materialize

TEXT = " ".join(generate_words(60, 1))
EDGE_CASE_ROWS = [
    *[(1, TEXT, "aa", None)] * 2,
    (None, TEXT, "aa", "x"),
    (2, f"{TEXT} more", None, "y"),
    (3, None, "aa", "x"),
    (4, "1234", None, None),
    (5, " ".join(generate_words(100_000, 2)), "aa", "x"),
    (6, "", "aa", "x"),
]


def test_each_stage_transforms_sample_corpus(spark, sample_corpus, sample_texts):
    stage_dfs = [read_table(spark, sample_corpus, "documents")]
    for _, stage in STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_corpus)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    identified, cleaned, deduplicated, mixed = (
        df.select("doc_id", "text").collect() for df in stage_dfs[1:-1]
    )

    assert set(identified) <= sample_texts.items() and len(identified) > 0.99 * len(
        sample_texts
    )
    expected_cleaned = brute_force.deduplicate_lines(dict(identified))
    assert sorted(cleaned) == sorted(
        (doc_id, text) for doc_id, (text, *_) in expected_cleaned.items()
    )
    assert stage_dfs[2].filter("n_chars != length(text)").isEmpty()
    groups = brute_force.find_jaccard_groups(dict(cleaned))
    assert sorted(deduplicated) == sorted(
        row for row in cleaned if groups[row.doc_id][1] == row.doc_id
    )

    word_counts = [
        sum(len(text.split()) for _, text in rows) for rows in (deduplicated, mixed)
    ]
    assert set(mixed) <= set(deduplicated) and word_counts[1] == pytest.approx(
        1.5 * word_counts[0], rel=0.01
    )
    packed = stage_dfs[-1].filter("piece = 0").collect()
    assert Counter(row.doc_id for row in packed) == Counter(row.doc_id for row in mixed)


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("language_id", [None, 1, 1, 2, 5]),
        ("line_dedup", [1, 2, 3, 4, 5, 6]),
        ("near_dedup", [1, 3, 4, 5, 6]),
        ("source_mix", [1, 1, 2, 2, 4, 4, 5]),
        ("packing", [None, 1, 1, 2, 3, 4, 5, 6]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, ids):
    docs = documents(spark, EDGE_CASE_ROWS, "lang", "source")
    result_df = dict(STAGES)[name](spark, docs, str(tmp_path))
    if name == "packing":
        result_df = result_df.filter("piece = 0")
    else:
        assert result_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(ids)


@pytest.mark.parametrize(
    ("rows", "kept"), [(EDGE_CASE_ROWS, {1, 5}), ([], set())], ids=["odd", "none"]
)
def test_pipeline_end_to_end(spark, tmp_path, rows, kept):
    documents(spark, rows, "lang", "source").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert {row.doc_id for row in run(spark, str(tmp_path)).collect()} == kept
