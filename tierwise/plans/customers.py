"""The customer base: master data, income estimates and ledgers joined into one row per customer.

Every source is aggregated to one row per customer before it is joined. The joins therefore cannot
fan out or skew, and they reuse the aggregates' partitioning: each source is shuffled once.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.functions.literals import literal
from tierwise.functions.numeric import positive_part, total
from tierwise.operators.frames import aggregate, extend, project
from tierwise.plans.ledgers import (
    drop_null_ids,
    ledger_columns,
    aggregate_ledger,
    summarise_ledger,
)
from tierwise.sources.catalog import Sources
from tierwise.sources.schemas import (
    CATEGORIES,
    DECLARED_AMOUNTS,
    INVESTMENT_LEDGERS,
    LEDGERS,
    SAVINGS_LEDGERS,
    SCHEMAS,
    Ledger,
)

MINOR_AGE_GROUP = "00-17"

# The 49 columns of the integrated customer base.
BASE_SCHEMA = {
    **SCHEMAS["clientes"],
    "estimador_ingreso": "double",
    **{
        column: dtype
        for ledger in LEDGERS
        for column, dtype in ledger_columns(ledger).items()
    },
    "ingreso_disponible_mensual": "double",
    "riqueza_neta": "double",
    "tiene_productos_inversion": "int",
    "tiene_productos_ahorro": "int",
}


def _sum_across_ledgers(ledgers: Sequence[Ledger], feature: str) -> str:
    return total(f"{ledger.prefix}_{feature}" for ledger in ledgers)


CAPACITY = {
    "ingreso_disponible_mensual": positive_part(
        "ingresos_mensuales - total_egresos_mensuales"
    ),
    "riqueza_neta": positive_part("total_activos - total_pasivos"),
}
INVESTMENT_TOTALS = {
    "inversion_saldo_last": _sum_across_ledgers(INVESTMENT_LEDGERS, "saldo_last"),
    "inversion_saldo_hist": _sum_across_ledgers(INVESTMENT_LEDGERS, "saldo_sum"),
    "inversion_meses": _sum_across_ledgers(INVESTMENT_LEDGERS, "n_meses"),
}
INVESTMENT_FLAGS = {
    "usa_fiducuenta": "int(fidu_n_reg > 0)",
    "usa_cdt_o_virtual": "int(cdt_n_reg > 0)",
    "usa_invesbot": "int(inv_n_reg > 0)",
    "tiene_productos_inversion": f"int({_sum_across_ledgers(INVESTMENT_LEDGERS, 'n_reg')} > 0)",
}
SAVINGS_FLAGS = {
    "tiene_productos_ahorro": f"int({_sum_across_ledgers(SAVINGS_LEDGERS, 'n_reg')} > 0)"
}


def merge_duplicate_customers(master: DataFrame) -> DataFrame:
    """Deduplicate customers by id using each column's maximum, since records have no timestamp.

    An output row can mix values from several input rows. All null ids merge into one customer.
    """
    max_exprs = {
        column: f"max({column})" for column in (*CATEGORIES, *DECLARED_AMOUNTS)
    }
    return aggregate(master, "numero_id", **max_exprs)


def left_join_by_customer(customers: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Left-join per-customer aggregates. Both sides are partitioned by id, so none is broadcast."""
    return customers.join(aggregates.hint("merge"), "numero_id", "left")


def join_customers_null_safe(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two DataFrames of the same customers on id, using null-safe equality."""
    renamed_right = right.withColumnRenamed("numero_id", "_same_id")
    return left.join(renamed_right, F.expr("numero_id <=> _same_id")).drop("_same_id")


def with_listed_flag(
    customers: DataFrame, flag: str, lookup_df: DataFrame
) -> DataFrame:
    """Add the 0/1 column ``flag``, indicating whether the customer's id is in ``lookup_df``."""
    lookup_ids = aggregate(drop_null_ids(lookup_df), "numero_id", _listed="max(1)")
    return project(
        left_join_by_customer(customers, lookup_ids),
        *customers.columns,
        **{flag: "coalesce(_listed, 0)"},
    )


def with_exclusion(
    customers: DataFrame, restrictions: DataFrame, as_of: date
) -> DataFrame:
    """Add ``exclusion``: 'age' for minors, 'restriction' for an active restriction, else null."""
    active_restrictions = restrictions.filter(
        f"(desde IS NULL OR desde <= {literal(as_of)}) AND (hasta IS NULL OR hasta >= {literal(as_of)})"
    )
    return extend(
        with_listed_flag(customers, "blocked", active_restrictions),
        exclusion=f"""CASE WHEN grupo_edad = '{MINOR_AGE_GROUP}' THEN 'age'
                           WHEN blocked = 1 THEN 'restriction' END""",
    )


def build_customer_features(
    sources: Sources,
    ledgers: Sequence[Ledger] = LEDGERS,
    with_estimate: bool = True,
    tallies: DataFrame | None = None,
) -> DataFrame:
    """Build one row per customer in the master, with all features of the given ledgers.

    Null numeric values become 0. Ids missing from the master are dropped, and the null-id customer
    matches nothing. Select only the columns you need so that Spark prunes the other aggregates.
    If ``tallies`` (precomputed aggregates per customer and ledger) is given, no snapshots are read.
    """
    joined_df = merge_duplicate_customers(sources.table("clientes"))
    if sources.eligible_only:
        restrictions = sources.table("restricciones")
        flagged_df = with_exclusion(
            drop_null_ids(joined_df), restrictions, sources.cut_day
        )
        joined_df = flagged_df.filter("exclusion IS NULL")
    numeric_columns = list(DECLARED_AMOUNTS)
    if with_estimate:
        estimates = drop_null_ids(sources.table("estimador_ing"))
        max_estimates = aggregate(
            estimates, "numero_id", estimador_ingreso="max(estimador_ingreso)"
        )
        joined_df = left_join_by_customer(joined_df, max_estimates)
        numeric_columns.append("estimador_ingreso")
    for ledger in ledgers:
        if tallies is None:
            ledger_aggregates = aggregate_ledger(sources, ledger)
        else:
            ledger_aggregates = tallies.filter(f"ledger = {literal(ledger.table)}")
        joined_df = left_join_by_customer(
            joined_df, summarise_ledger(ledger_aggregates, ledger)
        )
        numeric_columns.extend(ledger_columns(ledger))

    derived_exprs = dict(CAPACITY)
    if set(INVESTMENT_LEDGERS) <= set(ledgers):
        derived_exprs |= INVESTMENT_TOTALS | INVESTMENT_FLAGS
    if set(SAVINGS_LEDGERS) <= set(ledgers):
        derived_exprs |= SAVINGS_FLAGS
    zero_fill_exprs = {column: f"coalesce({column}, 0)" for column in numeric_columns}
    return extend(
        project(joined_df, "numero_id", *CATEGORIES, **zero_fill_exprs), **derived_exprs
    )


def customer_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer master deduplicated to one record per customer."""
    return merge_duplicate_customers(Sources(spark, data_dir).table("clientes"))


def customer_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's disposable monthly income, net worth and estimated income."""
    features = build_customer_features(Sources(spark, data_dir), ledgers=())
    return project(features, "numero_id", *CAPACITY, "estimador_ingreso")


def investment_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's investment balance totals, active months and product flags."""
    features = build_customer_features(Sources(spark, data_dir), with_estimate=False)
    return project(
        features, "numero_id", *INVESTMENT_TOTALS, *INVESTMENT_FLAGS, *SAVINGS_FLAGS
    )


def integrated_customer_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all seven sources into one 49-column row per customer."""
    return project(build_customer_features(Sources(spark, data_dir)), *BASE_SCHEMA)
