"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Jobs run unattended; use Spark's event log for job history.
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Training data checkpoints are no longer needed once the model is fitted.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Percentile passes and micro-batches reuse generated code, so cache the compiled classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No session adds JARs, and a class loader per session would compile everything twice.
    "spark.sql.artifact.isolation.enabled": "false",
}


def start_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the ``spark-submit`` master, or locally with ``local_cores``."""
    builder = SparkSession.builder.appName("tierwise").config(map=SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]")
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=dict(settings or {})).getOrCreate()


def clone_session(parent: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a new session with the parent's configuration, overridden by ``settings``."""
    session = parent.newSession()
    for key, value in (
        parent.conf.getAll | settings
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session
