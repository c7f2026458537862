"""Merge-on-read upserts on plain Parquet, for tables updated by streams and monthly loads.

Each upsert writes only the changed rows to its own directory, so its cost scales with the change
rather than the table size. Readers resolve each key's current version from committed directories.
Nothing is rewritten in place: a partial write is invisible and leaves the table unchanged.

Upserts have contiguous sequence numbers, so reads and writes do not need to list the history.
"""

import re
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tierwise.operators.frames import extend, project
from tierwise.sources import storage
from tierwise.sources.schemas import Schema, to_ddl

# Write a full snapshot at this interval to bound the number of versions read per key.
UPSERTS_PER_SNAPSHOT = 16


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key. Concurrent writers are not supported.

    Attributes:
        path: root directory, containing ``changes/<number>/<label>``, ``snapshots/<number>``, and
            ``labels/<label>/<number>`` for every sequence number at which a label was attempted.
        schema: column names and types.
        key: primary key columns.
        precedence: columns compared in order to pick a key's current version. The highest values
            win regardless of write order. If empty or tied, the latest upsert wins.
    """

    spark: SparkSession
    path: str
    schema: Schema
    key: Sequence[str]
    precedence: Sequence[str] = ()

    def labels(self, last: int | None = None) -> list[str]:
        """Return committed upsert labels, oldest first, optionally limited to the ``last`` N."""
        count = self._count()
        return [
            self._label(number) for number in range(1, count + 1)[-(last or count) :]
        ]

    def has(self, label: str) -> bool:
        """Return whether an upsert with this label has been committed."""
        return self._number(label) is not None

    def upsert(self, label: str, rows: DataFrame, delete_where: str = "false") -> bool:
        """Insert, update or delete rows by key. Keys must be unique within ``rows``.

        Idempotent per label: repeating a committed label is a no-op and returns False.
        """
        if not re.fullmatch(r"[^\W_][\w.-]*", label):
            raise ValueError(
                f"A label has letters and digits, then also '_', '.', '-': {label!r}"
            )
        if self.has(label):
            return False
        number = self._count() + 1
        attempt_marker = f"{self.path}/labels/{label}/{number}/{storage.SUCCESS_MARKER}"
        storage.write_file(self.spark, attempt_marker)
        self._write(rows, self._changes_folder(number, label), number, delete_where)
        if number % UPSERTS_PER_SNAPSHOT == 0:
            self._write(self.read(), self._snapshot_folder(number), number, "false")
        return True

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined with ``matching`` on its key columns."""
        count = self._count()
        snapshot = count - count % UPSERTS_PER_SNAPSHOT
        while snapshot and not storage.is_committed(
            self.spark, self._snapshot_folder(snapshot)
        ):
            snapshot -= UPSERTS_PER_SNAPSHOT
        paths = [self._snapshot_folder(snapshot)] if snapshot else []
        paths += [
            self._changes_folder(n, self._label(n))
            for n in range(snapshot + 1, count + 1)
        ]

        versions = self._scan(*paths)
        if matching is not None:
            versions = versions.join(matching, matching.columns, "left_semi")
        if len(paths) > 1:
            order_by = ", ".join(
                f"{column} DESC" for column in (*self.precedence, "_upsert")
            )
            row_num = f"row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY {order_by})"
            # Repartition by the full key. Otherwise the window would reuse the join's partitioning
            # on a subset of the key, and Spark could not split skewed partitions in either step.
            versions = extend(versions.repartition(*self.key), _place=row_num).filter(
                "_place = 1"
            )
        return project(versions.filter("NOT _deleted"), *self.schema)

    def written_by(self, label: str) -> DataFrame:
        """Return the rows inserted or updated by the given upsert."""
        path = self._changes_folder(self._number(label), label)
        return project(self._scan(path).filter("NOT _deleted"), *self.schema)

    def _label(self, number: int) -> str | None:
        committed = storage.finished_children(
            self.spark, f"{self.path}/changes/{number:09d}"
        )
        return committed[0] if committed else None

    def _number(self, label: str) -> int | None:
        attempts = map(
            int, storage.finished_children(self.spark, f"{self.path}/labels/{label}")
        )
        return next(
            (number for number in attempts if self._label(number) == label), None
        )

    def _count(self) -> int:
        """Count committed upserts using exponential search followed by binary search."""
        upper = 1
        while self._label(upper):
            upper *= 2
        if upper == 1 and storage.finished_children(self.spark, f"{self.path}/changes"):
            raise ValueError(
                f"The table at {self.path} has an older layout and must be rebuilt"
            )
        return bisect_left(
            range(1, upper), True, upper // 2, key=lambda n: not self._label(n)
        )

    def _changes_folder(self, number: int, label: str) -> str:
        return f"{self.path}/changes/{number:09d}/{label}"

    def _snapshot_folder(self, number: int) -> str:
        return f"{self.path}/snapshots/{number:09d}"

    def _scan(self, *paths: str) -> DataFrame:
        physical_schema = {**self.schema, "_upsert": "int", "_deleted": "boolean"}
        return self.spark.read.schema(to_ddl(physical_schema)).parquet(*paths)

    def _write(
        self, rows: DataFrame, path: str, number: int, delete_where: str
    ) -> None:
        df = project(
            rows,
            *self.schema,
            _upsert=str(number),
            _deleted=f"({delete_where}) IS TRUE",
        )
        df.write.parquet(path, mode="overwrite")
