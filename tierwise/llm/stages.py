"""Resumable execution of a sequence of corpus stages.

Each stage attempt writes a Parquet table to ``<output>/<stage>/<attempt>``, which serves as a
checkpoint once Spark commits it. Nothing is overwritten, and only the last completed stage is read
back, so earlier tables may be expired.
"""

import logging
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tierwise.llm.corpus import read_table
from tierwise.sources.sinks import read_document, write_document
from tierwise.sources.storage import finished_children, scratch_scope

log = logging.getLogger(__name__)

# A stage name and a transform that takes the session, the current documents and the data directory.
Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> DataFrame:
    """Run the pending stages on the documents in ``data_dir`` and return the final output.

    Raises ``ValueError`` if ``output_dir`` was initialized with a different data directory or
    different stage names. Changes to files within the data directory are not detected.
    """
    docs = read_table(spark, data_dir, "documents")
    _ensure_run_settings(
        spark,
        output_dir,
        {"data_dir": data_dir, "stages": [name for name, _ in stages]},
    )

    pending = []
    for name, stage in reversed(stages):
        if committed := finished_children(spark, f"{output_dir}/{name}"):
            log.info("Stage '%s' is already finished in %s", name, output_dir)
            docs = spark.read.parquet(f"{output_dir}/{name}/{committed[0]}")
            break
        pending.insert(0, (name, stage))

    for name, stage in pending:
        output_path = f"{output_dir}/{name}/{uuid4().hex}"
        with scratch_scope(spark):
            stage(spark, docs, data_dir).write.parquet(output_path)
        log.info("Stage '%s' is written to %s", name, output_path)
        docs = spark.read.parquet(output_path)
    return docs


def _ensure_run_settings(spark: SparkSession, output_dir: str, settings: dict) -> None:
    path = f"{output_dir}/_settings"
    saved_settings = read_document(spark, path)
    if saved_settings is None:
        write_document(spark, settings, path)
    elif saved_settings != settings:
        raise ValueError(
            f"{output_dir} holds a run with other settings: {saved_settings}"
        )
