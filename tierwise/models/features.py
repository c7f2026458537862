"""Feature selection and train/test splitting for the classifiers."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tierwise.functions.literals import array, literal_at
from tierwise.functions.text import missing_as_null
from tierwise.operators.frames import project
from tierwise.operators.metrics import compute_auc
from tierwise.operators.quantiles import Groups
from tierwise.operators.selection import with_stratified_sample_flag
from tierwise.plans.customers import BASE_SCHEMA, CAPACITY, build_customer_features
from tierwise.plans.ledgers import ledger_columns
from tierwise.plans.proxy import label_customers, proxy_label
from tierwise.rules import RULES, Rules
from tierwise.sources.catalog import Sources
from tierwise.sources.schemas import (
    CATEGORIES,
    DECLARED_AMOUNTS,
    INVESTMENT_LEDGERS,
    SAVINGS_LEDGERS,
)

# Columns used to derive the proxy label. A model trained on them would just relearn the label rule.
LEAKY_FEATURES = frozenset(
    [
        *DECLARED_AMOUNTS,
        *CAPACITY,
        "tiene_productos_inversion",
        "tiene_productos_ahorro",
        *(f"{ledger.prefix}_n_reg" for ledger in SAVINGS_LEDGERS),
        *(column for ledger in INVESTMENT_LEDGERS for column in ledger_columns(ledger)),
    ]
)


@dataclass(frozen=True)
class FeatureSet:
    """A model's numeric and categorical columns, and whether numeric values can be missing."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    numbers_have_gaps: bool = True

    @classmethod
    def of(
        cls, schema: Mapping[str, str], excluded: Collection[str] = ()
    ) -> "FeatureSet":
        """Build a feature set from a customer base schema, omitting the id and ``excluded``.

        String columns are categorical. Missing numeric values are already filled with 0.
        """
        feature_cols = [
            column
            for column in schema
            if column != "numero_id" and column not in excluded
        ]
        return cls(
            numeric=tuple(
                column for column in feature_cols if schema[column] != "string"
            ),
            categorical=tuple(
                column for column in feature_cols if schema[column] == "string"
            ),
            numbers_have_gaps=False,
        )

    @property
    def columns(self) -> tuple[str, ...]:
        """All feature columns, categorical first to match the customer base."""
        return self.categorical + self.numeric


MODEL_FEATURES = FeatureSet.of(BASE_SCHEMA, excluded=LEAKY_FEATURES)
ALL_FEATURES = FeatureSet.of(BASE_SCHEMA)


def with_clean_categories(df: DataFrame) -> DataFrame:
    """Replace placeholders such as 'N/A' with null in categorical columns."""
    return project(
        df, **{c: missing_as_null(c) if c in CATEGORIES else c for c in df.columns}
    )


def build_proxy_table(
    features_df: DataFrame, rules: Rules, features: FeatureSet = MODEL_FEATURES
) -> DataFrame:
    """Return each customer's features and ``target_proxy`` label."""
    labelled_df = label_customers(features_df, rules, *features.columns)
    return with_clean_categories(
        project(labelled_df, "numero_id", *features.columns, "target_proxy")
    )


def with_train_test_split(df: DataFrame, label: str, rules: Rules) -> DataFrame:
    """Add an ``is_test`` flag from a deterministic split stratified by ``label``."""
    test_fraction = rules.training.test_share
    seed = rules.training.seed
    return with_stratified_sample_flag(
        df, "is_test", test_fraction, "numero_id", Groups(label, (0, 1)), seed
    )


def model_feature_table(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Build the leakage-free modelling table: 17 features and the proxy label per customer."""
    return build_proxy_table(build_customer_features(Sources(spark, data_dir)), rules)


def stratified_split(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Flag the customers held out for testing, by default 25% of each proxy label class."""
    split_df = with_train_test_split(
        proxy_label(spark, data_dir, rules), "target_proxy", rules
    )
    return project(split_df, "numero_id", "target_proxy", "is_test")


def feature_leakage_screen(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Compute the exact univariate ROC AUC of each numeric base column against the proxy label."""
    columns = ALL_FEATURES.numeric
    labelled_df = label_customers(
        build_customer_features(Sources(spark, data_dir)), rules, *columns
    )
    unpivoted_df = project(
        labelled_df,
        "target_proxy",
        f"posexplode({array(columns)}) AS (position, value)",
    )
    return project(
        compute_auc(unpivoted_df, "value", "target_proxy", by=["position"]),
        f"{literal_at(columns, 'position')} AS column_name",
        "auc_roc",
        is_feature=literal_at(
            (column in MODEL_FEATURES.numeric for column in columns), "position"
        ),
    )
