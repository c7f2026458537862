"""Tests that latest_balance limits the number of snapshots per task."""

from tests.banks import write_bank
from tierwise.plans import ledgers


def test_partition_count_scales_with_snapshot_count(
    spark, many_tasks, monkeypatch, tmp_path
):
    monkeypatch.setattr(ledgers, "SNAPSHOTS_PER_TASK", 100)
    history = [
        ("2024-01-31", 9.0),
        ("2024-02-29", 1.0),
        ("2024-02-29", None),
        (None, 5.0),
    ]
    bank = write_bank(
        tmp_path, bolsillos=[(key, *row) for key in range(500) for row in history]
    )
    actual_df = ledgers.latest_balance(spark, bank)

    assert len(actual_df.inputFiles()) == 20
    expected = [("bolsillos", key, "2024-02-29", 1.0, 2) for key in range(500)]
    assert sorted(actual_df.collect()) == expected
    assert (
        actual_df.sparkSession is spark
        and spark.conf.get("spark.sql.shuffle.partitions") == "7"
    )
