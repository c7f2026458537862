"""Shared helpers for corpus operators: table access, deduplication by id and scratch storage."""

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.operators.frames import aggregate, project
from tierwise.sources.storage import scratch_folder, scratch_scope

# The six ASCII whitespace characters, which are the only word separators.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<name>.parquet`` from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file; ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def in_fold(num_folds: int, fold: int) -> str:
    """Return a SQL predicate for documents whose id hashes (CRC32) to the given fold."""
    return f"(crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % {num_folds} <=> {fold})"


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Return one row per id. All operators that reference rows by id apply this rule.

    Rows with a null id are dropped. For duplicate ids, the row with the greatest ``content`` is
    kept, with ties broken by greatest JSON value. Full rows are shuffled only if duplicates exist.
    """
    valid_df = df.filter(f"{key} IS NOT NULL")
    if (
        aggregate(valid_df.select(key), key, rows="count(1)")
        .filter("rows > 1")
        .isEmpty()
    ):
        return valid_df
    packed_df = project(valid_df, id=key, row="struct(*)")
    deduped_df = aggregate(
        packed_df, "id", row=f"max_by(row, struct(row.{content}, to_json(row)))"
    )
    return deduped_df.select("row.*")


def texts_by_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` (empty if null), then apply :func:`deduplicate_by_id`."""
    return deduplicate_by_id(
        project(docs, doc_id="bigint(doc_id)", text="coalesce(text, '')")
    )


def join_decisions(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Pack each document into the struct ``row`` and join it with ``decisions`` on ``doc_id``.

    The decisions are never broadcast: they grow with the corpus and are far larger in memory than
    the file size that Spark uses as its estimate.
    """
    packed_df = project(deduplicate_by_id(docs), "doc_id", row="struct(*)")
    return packed_df.join(decisions.hint("merge"), "doc_id", how)


def refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, from the current ``text``."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keeps_only_its_result[Operator: Callable](operator: Operator) -> Operator:
    """Materialize the operator's result to shared storage and clean up its intermediate tables."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = scratch_folder(spark)
        with scratch_scope(spark):
            result = operator(df, *args, **kwargs)
            result.write.parquet(path, mode="append")
        return spark.read.schema(result.schema).parquet(path)

    return wrapper
