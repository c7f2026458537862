"""Test levelled sorted runs: compaction, failure recovery and shuffle avoidance."""

from tierwise.llm.sorted_runs import RunLayout, SortedRuns

COUNTS_LAYOUT = RunLayout("digest", "n BIGINT", {"n": "sum(n)"})


def make_aligned_batch(spark, runs):
    return runs.aligned(
        spark.range(20).selectExpr("binary(string(id)) AS digest", "1L AS n")
    )


def test_compaction_completes_pending_merges_after_failure(spark, tmp_path):
    runs = SortedRuns(spark, str(tmp_path), COUNTS_LAYOUT, fan_in=2)
    for _ in range(5):
        runs.append(make_aligned_batch(spark, runs))
    SortedRuns(spark, str(tmp_path), COUNTS_LAYOUT, fan_in=2).compact()

    runs = SortedRuns(spark, str(tmp_path), COUNTS_LAYOUT, fan_in=2)
    assert [(run.first, run.last, run.level) for run in runs.live] == [
        (0, 3, 2),
        (4, 4, 0),
    ]
    assert [row.n for row in runs.read(runs.live[0]).collect()] == [4] * 20
    assert [row.n for row in runs.combined(runs.entries()).collect()] == [5] * 20


def test_join_with_combined_runs_shuffles_only_the_batch(spark, tmp_path, capsys):
    runs = SortedRuns(spark, str(tmp_path), COUNTS_LAYOUT)
    for _ in range(3):
        runs.append(make_aligned_batch(spark, runs))
    joined_df = (
        make_aligned_batch(spark, runs)
        .drop("n")
        .join(runs.combined(runs.entries()), "digest", "left")
    )
    joined_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert [row.n for row in joined_df.collect()] == [3] * 20


def test_runs_are_rebucketed_when_shuffle_partitions_double(spark, tmp_path):
    def reopen_runs(num_partitions):
        spark.conf.set("spark.sql.shuffle.partitions", num_partitions)
        SortedRuns(spark, str(tmp_path), COUNTS_LAYOUT).widen()
        return SortedRuns(spark, str(tmp_path), COUNTS_LAYOUT)

    bucket_counts = []
    for num_partitions in (2, 4, 7, 9, 3):
        runs = reopen_runs(num_partitions)
        runs.append(make_aligned_batch(spark, runs))
        bucket_counts.append([run.buckets for run in runs.live])
    assert bucket_counts == [[2], [4, 4], [4, 4, 4], [9, 9], [9, 9, 9]]
    joined_df = (
        make_aligned_batch(spark, runs)
        .drop("n")
        .join(runs.combined(runs.entries()), "digest", "left")
    )
    assert [row.n for row in joined_df.collect()] == [5] * 20


def test_empty_directory_has_no_entries(spark, tmp_path):
    entries_df = SortedRuns(spark, str(tmp_path), COUNTS_LAYOUT).entries()
    assert entries_df.columns == ["digest", "n"] and entries_df.isEmpty()
