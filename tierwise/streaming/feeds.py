"""Streaming Parquet file sources for the bank's tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tierwise.sources.catalog import Sources
from tierwise.sources.schemas import SCHEMAS, to_ddl


@dataclass(frozen=True)
class Feeds(Sources):
    """A landing directory where new files arrive at any depth under ``<table>.parquet/``.

    Each micro-batch processes at most ``files_per_batch`` files per table.
    """

    files_per_batch: int = 10_000

    def table(self, name: str) -> DataFrame:
        """Read the table as a stream with its declared schema."""
        self._check(name)
        reader = self.spark.readStream.schema(to_ddl(SCHEMAS[name]))
        reader = reader.options(
            maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True
        )
        return reader.parquet(self.path(name))

    def check_arrivals(self) -> None:
        """Validate the columns of opened feeds that previously had no files."""
        self.checked(list(self._verified))
