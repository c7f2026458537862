"""Data quality checks on the raw sources, covering data that integration zero-fills or drops."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tierwise.functions.literals import literal
from tierwise.functions.numeric import sum_or_zero
from tierwise.operators.frames import (
    aggregate,
    extend,
    project,
    union_with_label,
    summary_rows,
    literal_table,
    explode_records,
    union,
)
from tierwise.plans.ledgers import drop_null_ids
from tierwise.sources.catalog import Sources, find_data_dir
from tierwise.sources.schemas import (
    CATEGORIES,
    CORE_TABLES,
    DECLARED_AMOUNTS,
    LEDGERS,
    SCHEMAS,
)

# Every column of the seven sources as (source, column, type).
_SOURCE_COLUMNS = [
    (name, *column) for name in CORE_TABLES for column in SCHEMAS[name].items()
]

# The amount column to reconcile for each source.
_AMOUNTS = {"estimador_ing": "estimador_ingreso"} | {
    ledger.table: "saldo" for ledger in LEDGERS
}


def register_sources(
    spark: SparkSession, data_dir: str, fallback_dirs: Sequence[str] = ()
) -> DataFrame:
    """Register the seven sources as SQL views and summarise their columns, row counts and ids.

    Uses the first directory that exists. A missing table or column raises an error; empty tables
    are allowed.
    """
    Sources(
        spark, find_data_dir(spark, [data_dir, *fallback_dirs])
    ).checked().register()
    return spark.sql(" UNION ALL ".join(f"""SELECT '{name}' AS source,
                       '{",".join(SCHEMAS[name])}' AS column_names,
                       count(*) AS row_count,
                       count(DISTINCT numero_id) AS distinct_ids,
                       count_if(numero_id IS NULL) AS null_id_rows,
                       min(numero_id) AS min_id,
                       max(numero_id) AS max_id
                FROM {name}""" for name in CORE_TABLES))


def _unpivot_source(sources: Sources, table_name: str) -> DataFrame:
    """Unpivot a source to one row per cell, with its column index and value in a typed column."""
    records = [
        {
            "position": str(position),
            "as_bigint": "NULL",
            "as_double": "NULL",
            "as_string": "NULL",
        }
        | {f"as_{dtype}": column}
        for position, (source, column, dtype) in enumerate(_SOURCE_COLUMNS)
        if source == table_name
    ]
    return explode_records(sources.table(table_name), records)


def source_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact null, distinct, empty string, zero and negative counts per source column.

    Each source is scanned once. Values are counted map-side before the shuffle, so a skewed value
    contributes only one row per task.
    """
    unpivoted_df = union(
        _unpivot_source(Sources(spark, data_dir), name) for name in CORE_TABLES
    )
    value_counts = extend(
        aggregate(unpivoted_df, *unpivoted_df.columns, copies="count(*)"),
        number="coalesce(as_double, as_bigint)",
        is_null="as_string IS NULL AND number IS NULL",
    )
    column_stats = aggregate(
        value_counts,
        "position",
        row_count="sum(copies)",
        null_count="sum(copies) FILTER (WHERE is_null)",
        distinct_count="count_if(NOT is_null)",
        empty="sum(copies) FILTER (WHERE as_string = '')",
        zero="sum(copies) FILTER (WHERE number = 0)",
        negative="sum(copies) FILTER (WHERE number < 0)",
    )
    column_metadata = literal_table(
        spark,
        [(position, *column) for position, column in enumerate(_SOURCE_COLUMNS)],
        "position int, source string, column_name string, kind string",
    )
    return project(
        column_metadata.join(column_stats, "position", "left").fillna(0),
        "source",
        "column_name",
        "row_count",
        "null_count",
        "distinct_count",
        empty_count="IF(kind = 'string', empty, NULL)",
        zero_count="IF(kind = 'string', NULL, zero)",
        negative_count="IF(kind = 'string', NULL, negative)",
    )


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matched and dropped rows, ids and amounts, plus uncovered customers, per source.

    A single aggregation by id over all seven sources replaces six joins to the customer master.
    """
    sources = Sources(spark, data_dir)
    tables = {
        name: project(
            sources.table(name), "numero_id", amount=_AMOUNTS.get(name, "double(NULL)")
        )
        for name in CORE_TABLES
    }
    totals_by_id = aggregate(
        union_with_label("source", tables),
        "numero_id",
        known="numero_id IS NOT NULL AND bool_or(source = 'clientes')",
        **{f"{name}_rows": f"count_if(source = '{name}')" for name in _AMOUNTS},
        **{
            f"{name}_amount": f"sum(amount) FILTER (WHERE source = '{name}')"
            for name in _AMOUNTS
        },
    )
    is_orphan = "numero_id IS NOT NULL AND NOT known"
    return summary_rows(
        totals_by_id,
        (
            {
                "source": literal(name),
                "matched_rows": sum_or_zero(f"{name}_rows", where="known"),
                "orphan_rows": sum_or_zero(f"{name}_rows", where=is_orphan),
                "null_id_rows": sum_or_zero(f"{name}_rows", where="numero_id IS NULL"),
                "matched_ids": f"count_if(known AND {name}_rows > 0)",
                "orphan_ids": f"count_if({is_orphan} AND {name}_rows > 0)",
                "uncovered_customers": f"count_if(known AND {name}_rows = 0)",
                "matched_amount": sum_or_zero(f"{name}_amount", where="known"),
                "dropped_amount": sum_or_zero(f"{name}_amount", where="NOT known"),
            }
            for name in _AMOUNTS
        ),
    )


def customer_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate customers, their conflicting columns and whether merging mixes records.

    A record equal to the merged record holds the maximum of every column, so it is also the
    maximum in struct order. Only that record needs to be compared.
    """
    attributes = (*CATEGORIES, *DECLARED_AMOUNTS)
    master = drop_null_ids(Sources(spark, data_dir).table("clientes"))
    record_counts = aggregate(master, "numero_id", *attributes, copies="count(*)")
    conflict_exprs = ", ".join(
        f"IF(min({c}) != max({c}), {literal(c)}, NULL)" for c in attributes
    )
    max_record = f"max(struct({', '.join(attributes)}))"
    merged_record = f"struct({', '.join(f'max({c}) AS {c}' for c in attributes)})"
    return aggregate(
        record_counts,
        "numero_id",
        record_count="sum(copies)",
        distinct_records="count(*)",
        conflicting_columns=f"concat_ws(',', {conflict_exprs})",
        is_blend=f"{max_record} != {merged_record}",
    ).filter("record_count > 1")
