"""Read the bank's source tables with their declared schemas."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tierwise.functions.text import parse_snapshot_date
from tierwise.operators.frames import union_with_label
from tierwise.sources import storage
from tierwise.sources.schemas import CORE_TABLES, LEDGERS, SCHEMAS, Ledger, to_ddl


class MissingSourceError(FileNotFoundError):
    """Raised when a data directory, source table or upstream job output is missing."""


class SourceSchemaError(ValueError):
    """Raised when a source table is missing a declared column."""


def find_data_dir(spark: SparkSession, candidates: Sequence[str]) -> str:
    """Return the first candidate directory that exists."""
    for candidate in candidates:
        if storage.exists(spark, candidate):
            return candidate
    raise MissingSourceError(f"No data folder found; tried {', '.join(candidates)}")


@dataclass(frozen=True)
class Sources:
    """Catalog of source tables, each a ``<table>.parquet`` file or directory in ``data_dir``.

    Attributes:
        cut_day: optional cutoff date; ledgers include only rows with a valid date on or before it.
        eligible_only: whether to include only customers eligible for the app on the cutoff date.
    """

    spark: SparkSession
    data_dir: str
    cut_day: date | None = None
    eligible_only: bool = False
    _verified: dict[str, bool] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if self.eligible_only and self.cut_day is None:
            raise ValueError("Eligibility is judged on the cut day, so give one")

    def path(self, name: str) -> str:
        """Return the table's path, or raise :class:`MissingSourceError` if it does not exist."""
        path = f"{self.data_dir}/{name}.parquet"
        if not storage.exists(self.spark, path):
            raise MissingSourceError(f"Source '{name}' is missing: nothing at {path}")
        return path

    def table(self, name: str) -> DataFrame:
        """Read the full table with its declared schema; raise if a declared column is missing."""
        self._check(name)
        return self.spark.read.schema(to_ddl(SCHEMAS[name])).parquet(self.path(name))

    def ledger(self, ledger: Ledger) -> DataFrame:
        """Read a ledger's snapshots, up to and including the cutoff date if one is set."""
        df = self.table(ledger.table)
        if self.cut_day is None:
            return df
        # Strings starting with a valid date sort chronologically, allowing Parquet filter pushdown.
        filtered = df.filter(f"fecha < '{self.cut_day + timedelta(days=1)}'")
        return filtered.filter(f"{parse_snapshot_date('fecha')} IS NOT NULL")

    def snapshots(self, ledgers: Sequence[Ledger] = LEDGERS) -> DataFrame:
        """Union the ledgers' snapshots, adding a ``ledger`` column with the source table name."""
        return union_with_label(
            "ledger", {ledger.table: self.ledger(ledger) for ledger in ledgers}
        )

    def as_of(self, cutoff_date: date | None) -> "Sources":
        """Return a copy of this catalog with the given balance cutoff date."""
        return replace(self, cut_day=cutoff_date)

    def checked(self, table_names: Sequence[str] = CORE_TABLES) -> "Sources":
        """Validate up front that the tables and their declared columns exist, so jobs fail fast."""
        for name in (
            (*table_names, "restricciones") if self.eligible_only else table_names
        ):
            self._check(name)
        return self

    def register(self, table_names: Sequence[str] = CORE_TABLES) -> None:
        """Register the tables as temporary views for ``spark.sql``."""
        for name in table_names:
            self.table(name).createOrReplaceTempView(name)

    def _check(self, name: str) -> None:
        """Check for missing columns, which Spark would otherwise read as all null.

        Validation is deferred for a table that has no files yet.
        """
        if self._verified.setdefault(name, False):
            return
        if actual_cols := storage.stored_columns(self.spark, self.path(name)):
            missing = [
                col for col in SCHEMAS[name] if col not in map(str.lower, actual_cols)
            ]
            if missing:
                raise SourceSchemaError(
                    f"Source '{name}' lacks the columns {', '.join(missing)}"
                )
            self._verified[name] = True
