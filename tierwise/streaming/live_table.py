"""Streaming upserts into a keyed table, with exactly-once semantics.

Spark replays an interrupted micro-batch from its checkpoint with the same batch id, and the table
applies each id once. None of the streams sets a watermark: the feeds can be arbitrarily late, and
a watermark would drop late data.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierwise.session import clone_session
from tierwise.sources.keyed_table import KeyedTable
from tierwise.sources.storage import scratch_scope

# Spark keeps one state store per shuffle partition, and each writes a file in every batch.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}

# State that grows with customers or events belongs on disk, not on the executors' heap.
GROWING_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@dataclass(frozen=True)
class LiveTable:
    """A stream and its target table. The checkpoint is stored in the table's directory.

    Attributes:
        stream: the input streaming DataFrame.
        table: the target table.
        changes: transforms a micro-batch and its label into the rows to upsert.
        settings: Spark config overrides for this stream, which runs in its own session.
        before_batch: hook called before a micro-batch writes anything; raise to stop the stream.
    """

    stream: DataFrame
    table: KeyedTable
    changes: Callable[[DataFrame, str], DataFrame]
    settings: Mapping[str, str] = field(default_factory=dict)
    before_batch: Callable[[], None] = lambda: None

    @classmethod
    def of_aggregate(
        cls,
        aggregated_df: DataFrame,
        path: str,
        key: Sequence[str],
        settings: Mapping[str, str],
    ) -> "LiveTable":
        """Create a live table that upserts the updated groups of a streaming aggregation."""
        table = KeyedTable(
            aggregated_df.sparkSession, path, dict(aggregated_df.dtypes), key
        )
        return cls(aggregated_df, table, lambda batch_df, _: batch_df, settings)

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes', or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self._in_own_session().writeStream.outputMode("update").trigger(**trigger)
        )
        writer = writer.option("checkpointLocation", f"{self.table.path}/checkpoint")
        return writer.foreachBatch(self._apply).start()

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start().awaitTermination()

    def _in_own_session(self) -> DataFrame:
        """Return the stream bound to a clone of its session with ``settings`` applied."""
        parent_session = self.stream.sparkSession
        session = clone_session(parent_session, self.settings)
        view = f"stream_{uuid4().hex}"
        self.stream.createGlobalTempView(view)
        try:
            return session.table(
                f"{session.conf.get('spark.sql.globalTempDatabase')}.{view}"
            )
        finally:
            parent_session.catalog.dropGlobalTempView(view)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.before_batch()
        label = f"batch-{batch_id}"
        if self.table.has(label):
            # The table is ahead of the checkpoint. Run the batch anyway to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(self.table.spark):
            self.table.upsert(label, self.changes(batch_df, label))
