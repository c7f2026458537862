"""Standalone preprocessing steps, fitted on the pilot cohort and applied to all customers."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.concurrency import run_concurrently
from tierwise.functions.numeric import total
from tierwise.models.features import MODEL_FEATURES
from tierwise.operators import preprocessing
from tierwise.operators.frames import extend, project
from tierwise.operators.preprocessing import fill_nulls, scale_by_spread
from tierwise.plans.customers import (
    build_customer_features,
    merge_duplicate_customers,
    with_listed_flag,
)
from tierwise.sources.catalog import Sources
from tierwise.sources.schemas import CATEGORIES, DECLARED_AMOUNTS, SAVINGS_LEDGERS
from tierwise.sources.storage import materialize


def _with_pilot_cohort(df: DataFrame, sources: Sources) -> tuple[DataFrame, DataFrame]:
    """Materialise the customers with an ``in_pilot`` flag and return them and the pilot subset."""
    customers_df = materialize(
        with_listed_flag(df, "in_pilot", sources.table("piloto"))
    )
    return customers_df, customers_df.filter("in_pilot = 1")


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in the customer master with the pilot cohort's medians and modes."""
    sources = Sources(spark, data_dir)
    customers_df, pilot_df = _with_pilot_cohort(
        merge_duplicate_customers(sources.table("clientes")), sources
    )
    modes, medians = run_concurrently(
        spark,
        [
            lambda: preprocessing.modes(
                preprocessing.level_counts(pilot_df, CATEGORIES), CATEGORIES
            ),
            lambda: preprocessing.medians(pilot_df, DECLARED_AMOUNTS),
        ],
    )
    fill_values = modes | medians
    return project(
        extend(
            customers_df,
            filled_count=total(["0", *(f"int({c} IS NULL)" for c in fill_values)]),
        ),
        "numero_id",
        *(
            f"{fill_nulls(column, fill_values)} AS {column}"
            for column in (*CATEGORIES, *DECLARED_AMOUNTS)
        ),
        "filled_count",
    )


def scale_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale numeric features by their standard deviation in the pilot cohort, without centring."""
    sources = Sources(spark, data_dir)
    features_df = build_customer_features(sources, SAVINGS_LEDGERS)
    numeric_df = project(features_df, "numero_id", *MODEL_FEATURES.numeric)
    customers_df, pilot_df = _with_pilot_cohort(numeric_df, sources)
    scales = preprocessing.spreads(pilot_df, MODEL_FEATURES.numeric)
    return project(
        customers_df,
        "numero_id",
        **{c: scale_by_spread(c, scale) for c, scale in scales.items()},
    )


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each categorical value to its one-hot index, using the pilot cohort's levels."""
    sources = Sources(spark, data_dir)
    categories_df = project(
        merge_duplicate_customers(sources.table("clientes")), "numero_id", *CATEGORIES
    )
    customers_df, pilot_df = _with_pilot_cohort(categories_df, sources)
    levels_df = preprocessing.level_table(
        materialize(preprocessing.level_counts(pilot_df, CATEGORIES))
    )
    index_cols = {f"pos_{column}": column for column in CATEGORIES}
    return project(
        preprocessing.with_level_indices(customers_df, levels_df, index_cols),
        "numero_id",
        *index_cols,
        vector_size=f"int({levels_df.count()})",
    )
