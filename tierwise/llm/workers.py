"""Set up the executors' Python workers for the corpus operators."""

from pyspark.sql import SparkSession

from tierwise.llm.words import SLICE_BYTES
from tierwise.shipping import ship_library

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable on the workers and cap the Arrow batch size.

    Spark's default limit suits narrow rows. Processing texts or term lists takes several times the
    batch size in memory, so a lower limit is applied unless the session already sets one.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, SLICE_BYTES)
    ship_library(spark)
