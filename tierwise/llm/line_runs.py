"""Incremental line deduplication state, stored as levelled sorted runs of line hashes.

Each entry holds a line's document count and maximum document id. Each new batch is anti-joined
with the runs (``sorted_runs``) by sort-merge join, and the remaining entries form a new run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm.sorted_runs import RunLayout, SortedRuns
from tierwise.operators.frames import aggregate

_LAYOUT = RunLayout(
    key="line_hash",
    values="docs BIGINT, keeper BIGINT",
    combined={"docs": "sum(docs)", "keeper": "max(keeper)"},
)


class LineRuns(SortedRuns):
    """Line hash runs in a directory. A line is *repeated* once it is in ``min_docs`` documents."""

    def __init__(
        self, spark: SparkSession, state_dir: str, min_docs: int = 3, fan_in: int = 4
    ):
        super().__init__(spark, state_dir, _LAYOUT, fan_in, setting=min_docs)
        if any(run.setting != min_docs for run in self.live):
            raise ValueError(
                f"The runs in {state_dir} were not made for min_docs={min_docs}"
            )
        self._is_repeated = f"docs >= {min_docs}"

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Add ``line_hash`` and ``doc_id`` rows. The documents must not be in an earlier batch.

        Batch ids start at 0. Replayed batches are ignored.
        """
        if batch_id > self.batches:
            raise ValueError(
                f"Batch {self.batches} must be added before batch {batch_id}"
            )
        if batch_id == self.batches:
            self.widen()
            self.append(self.news(lines))
        self.compact()

    def news(self, lines: DataFrame) -> DataFrame:
        """Aggregate a batch, skipping lines repeated in a run with an equal or higher ``keeper``."""
        entries = aggregate(
            lines, "line_hash", docs="count(DISTINCT doc_id)", keeper="max(doc_id)"
        )
        entries = self.aligned(entries)
        for run in self.live:
            known_repeats = self.read(run).filter(self._is_repeated)
            known_repeats = known_repeats.selectExpr(
                "line_hash AS known_hash", "keeper AS known_keeper"
            )
            join_condition = F.expr("line_hash = known_hash AND keeper <= known_keeper")
            entries = entries.join(known_repeats.hint("merge"), join_condition, "anti")
        return entries

    def repeated(self) -> DataFrame:
        """Return each repeated line's ``line_hash`` and maximum document id (``keeper``)."""
        return self.combined(self.entries()).filter(self._is_repeated).drop("docs")
