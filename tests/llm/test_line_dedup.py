"""Test line deduplication and the sorted runs that persist its state."""

import re

import pytest

from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, documents
from tierwise.llm.line_dedup import (
    drop_repeated_lines,
    line_hashes,
    drop_lines_using_runs,
)
from tierwise.llm.line_runs import LineRuns

BOILERPLATE_LINE = "Subscribe to our newsletter today"
TEXTS = {
    -5: f"first\n{BOILERPLATE_LINE}\n\n{BOILERPLATE_LINE}\n",
    1: f" \t{BOILERPLATE_LINE.upper()}\x0b\r\nonly twice in the whole corpus",
    2: BOILERPLATE_LINE,
    2**62: f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}",
    4: "only twice in the whole corpus\n" * 3 + f"\u00a0{BOILERPLATE_LINE}",
    5: None,
    6: "",
    7: "\n".join(f"{BOILERPLATE_LINE} {number % 9000}" for number in range(30_000)),
    8: "\n".join(f"{BOILERPLATE_LINE} {number}" for number in range(0, 9000, 2)),
    9: "\n".join(f"{BOILERPLATE_LINE} {number}" for number in range(0, 9000, 3)),
    **{doc_id: "😀" * 19 + "\n" + "😀" * 20 for doc_id in (10, 11, 12)},
    **{
        doc_id: f"{letter} stays as it is, in any case"
        for doc_id, letter in zip((13, 14, 15), "Ééé")
    },
}


def collect_results(cleaned_df):
    return collect_by_id(cleaned_df.select("doc_id", "text", "n_lines", "n_dropped"))


@pytest.mark.parametrize(("batches", "fan_in"), [(1, 2), (5, 2)])
def test_matches_brute_force_regardless_of_batching(spark, batches, fan_in):
    cleaned_df = drop_repeated_lines(
        documents(spark, TEXTS), batches=batches, fan_in=fan_in
    )
    assert collect_results(cleaned_df) == brute_force.deduplicate_lines(TEXTS)


def test_duplicate_rows_count_once_and_other_columns_pass_through(spark):
    docs = documents(
        spark,
        [
            (1, BOILERPLATE_LINE),
            (1, BOILERPLATE_LINE),
            (2, "A"),
            (2, BOILERPLATE_LINE),
            (None, BOILERPLATE_LINE),
        ],
    )
    cleaned_df = drop_repeated_lines(docs)
    assert collect_results(cleaned_df) == {
        1: (BOILERPLATE_LINE, 1, 0),
        2: (BOILERPLATE_LINE, 1, 0),
    }
    assert cleaned_df.columns == [*docs.columns, "n_dropped"]
    assert set(cleaned_df.drop("doc_id", "text", "n_lines", "n_dropped").first()) == {
        "mine"
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert drop_repeated_lines(documents(spark, [])).isEmpty()
    assert LineRuns(spark, str(tmp_path)).repeated().isEmpty()


def test_runs_persist_across_instances_and_add_batches_idempotently(spark, tmp_path):
    def ingest_batch(batch_id, doc_id):
        runs = LineRuns(spark, str(tmp_path), fan_in=2)
        docs = documents(spark, {doc_id: BOILERPLATE_LINE})
        runs.add(batch_id, line_hashes(docs))
        n_dropped = (
            drop_lines_using_runs(docs, line_hashes(docs), runs).first().n_dropped
        )
        return n_dropped, [run.level for run in runs.live]

    assert ingest_batch(0, 50) == (0, [0])
    assert ingest_batch(1, 40) == ingest_batch(1, 40) == (0, [1])
    assert ingest_batch(2, 30) == (1, [1, 0])
    assert ingest_batch(3, 60) == (0, [2])
    # The output of an interrupted compaction is ignored, and the compaction is retried.
    next(tmp_path.glob("0-3-2-*/_SUCCESS")).unlink()
    assert ingest_batch(3, 60) == (0, [2])
    with pytest.raises(ValueError, match="Batch 4"):
        ingest_batch(6, 1)
    with pytest.raises(ValueError, match="min_docs"):
        LineRuns(spark, str(tmp_path), min_docs=2)


@pytest.mark.parametrize(
    ("fan_in", "stored_entries"), [(3, 1), (4, 3)], ids=["merged", "apart"]
)
def test_occurrences_are_summed_across_runs(spark, tmp_path, fan_in, stored_entries):
    runs = LineRuns(spark, str(tmp_path), fan_in=fan_in)
    for batch_id in range(3):
        runs.add(batch_id, line_hashes(documents(spark, {batch_id: BOILERPLATE_LINE})))
    assert [row.keeper for row in runs.repeated().collect()] == [2]
    assert spark.read.parquet(*runs.repeated().inputFiles()).count() == stored_entries


def test_batch_uses_sort_merge_anti_join_without_shuffling_runs(
    spark, tmp_path, capsys
):
    runs = LineRuns(spark, str(tmp_path))
    runs.add(
        0, line_hashes(documents(spark, dict.fromkeys((7, 8, 9), BOILERPLATE_LINE)))
    )
    new_entries_df = runs.news(
        line_hashes(
            documents(spark, {1: f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE} or tomorrow"})
        )
    )
    new_entries_df.explain()
    plan = capsys.readouterr().out
    assert re.search("SortMergeJoin .*LeftAnti", plan) and "Bucketed: true" in plan
    assert "hashpartitioning(known_hash" not in plan
    assert new_entries_df.count() == 1
