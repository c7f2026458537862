"""Incremental state stored as LSM-style sorted runs: Parquet tables bucketed by a single key.

Runs are immutable. Each batch adds a level-0 run, and any ``fan_in`` runs on the same level are
compacted into one run on the next. A batch therefore reads a logarithmic number of runs. All runs
share the same bucketing and sort order, so they are shuffled only when the state is rebucketed.

A run becomes visible once Spark commits it, so a failure at any point leaves the state consistent.
Only one writer is supported at a time. Runs superseded by compaction remain and may be expired.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tierwise.functions.literals import literal
from tierwise.llm.skew import shuffle_partitions
from tierwise.operators.frames import Record, aggregate, literal_table, union
from tierwise.sources.storage import finished_children


class RunLayout(NamedTuple):
    """Entry schema: a binary hash ``key``, the value columns and the aggregates that merge them."""

    key: str
    values: str
    combined: Record

    @property
    def columns(self) -> str:
        """The full schema as a DDL string."""
        return f"{self.key} BINARY, {self.values}"


class Run(NamedTuple):
    """A run covering batches ``first`` to ``last``. Its fields form its directory name.

    ``attempt`` is random, so a retry never has to clean up the output of an earlier attempt.
    """

    first: int
    last: int
    level: int
    buckets: int
    setting: int
    attempt: int


class SortedRuns:
    """Manages the runs in a directory. Each records the ``setting`` used to build its entries."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: RunLayout,
        fan_in: int = 4,
        setting: int = 0,
    ):
        if fan_in < 2:
            raise ValueError(f"A merge needs at least two runs, not {fan_in}")
        self._spark = spark
        self._folder = folder
        self._layout = layout
        self._fan_in, self._setting = fan_in, setting
        committed = (
            Run(*map(int, name.split("-"))) for name in finished_children(spark, folder)
        )
        #: Runs not superseded by compaction, oldest first.
        self.live: list[Run] = []
        for run in sorted(
            committed, key=lambda run: (run.first, -run.last, -run.buckets)
        ):
            if run.first == self.batches:
                self.live.append(run)
        self._buckets = self.live[0].buckets if self.live else shuffle_partitions(spark)

    @property
    def batches(self) -> int:
        """The number of batches appended so far, which is also the next batch's index."""
        return self.live[-1].last + 1 if self.live else 0

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition by key to match the bucketing of the runs."""
        return df.repartition(self._buckets, self._layout.key)

    def combined(self, entries: DataFrame) -> DataFrame:
        """Aggregate the entries to one row per key."""
        return aggregate(entries, self._layout.key, **self._layout.combined)

    def entries(self) -> DataFrame:
        """Return the union of all live runs. A key appears at most once per run."""
        if not self.live:
            return literal_table(self._spark, [], self._layout.columns)
        return union(map(self.read, self.live))

    def read(self, run: Run) -> DataFrame:
        """Read one run, preserving its bucketing."""
        with self._table_name() as table:
            self._spark.sql(
                f"""CREATE TABLE {table} (run_key BINARY, {self._layout.values}) USING parquet
                    CLUSTERED BY (run_key) SORTED BY (run_key) INTO {run.buckets} BUCKETS
                    LOCATION {literal(self._path(run))}"""
            )
            run_df = self._spark.table(table)
        # Spark 4.1 treats a union of bare scans as bucketed but only concatenates their partitions,
        # so equal keys would not be co-located. The filter forces a bucket-wise union, and the
        # rename lets Spark still recognize that all inputs share the same partitioning.
        return run_df.filter("run_key IS NOT NULL").withColumnRenamed(
            "run_key", self._layout.key
        )

    def append(self, entries: DataFrame) -> None:
        """Write the next batch. Entries must be :meth:`aligned` and unique per key."""
        self.live.append(self._write(entries, self.batches, self.batches, level=0))

    def compact(self) -> None:
        """Run all pending compactions, including any left over from an earlier failure."""
        start = 0
        while len(runs := self.live[start : start + self._fan_in]) == self._fan_in:
            if runs[0].level != runs[-1].level:
                start += 1
                continue
            entries = self.combined(union(map(self.read, runs)))
            merged = self._write(
                entries, runs[0].first, runs[-1].last, runs[0].level + 1
            )
            self.live[start : start + self._fan_in] = [merged]
            start = 0

    def widen(self) -> None:
        """Merge and rebucket all runs once shuffle partitions reach twice the bucket count.

        The new run has one bucket per shuffle partition. Each bucket is processed by one task, so
        the bucket count must grow with the corpus. Waiting for a doubling keeps rewrites rare. A
        session with fewer partitions leaves the bucketing unchanged.
        """
        target_buckets = shuffle_partitions(self._spark)
        if not self.live or target_buckets < 2 * self._buckets:
            return
        entries = self.combined(self.entries()).repartition(
            target_buckets, self._layout.key
        )
        self.live = [
            self._write(
                entries, 0, self.batches - 1, self.live[0].level, target_buckets
            )
        ]
        self._buckets = target_buckets

    def _path(self, run: Run) -> str:
        return f"{self._folder}/{'-'.join(map(str, run))}"

    def _write(
        self,
        entries: DataFrame,
        first: int,
        last: int,
        level: int,
        n_buckets: int | None = None,
    ) -> Run:
        run = Run(
            first, last, level, n_buckets or self._buckets, self._setting, uuid4().node
        )
        run_df = entries.withColumnRenamed(self._layout.key, "run_key")
        writer = run_df.write.bucketBy(run.buckets, "run_key").sortBy("run_key")
        with self._table_name() as table:
            writer.saveAsTable(table, "parquet", path=self._path(run))
        return run

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, since bucketing requires a catalog entry.

        The table is dropped on exit, which leaves its files in place.
        """
        table = f"sorted_run_{uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")
