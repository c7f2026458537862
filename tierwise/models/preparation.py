"""Feature preprocessing: convert a feature table into numeric vectors with sample weights."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tierwise.concurrency import run_concurrently
from tierwise.functions.literals import array, double, literal_at
from tierwise.models.features import (
    MODEL_FEATURES,
    FeatureSet,
    build_proxy_table,
    with_train_test_split,
)
from tierwise.operators import preprocessing
from tierwise.operators.frames import (
    double_array_literal,
    extend,
    project,
    literal_table,
)
from tierwise.operators.preprocessing import fill_nulls
from tierwise.plans.customers import build_customer_features
from tierwise.rules import RULES, Rules
from tierwise.sources.catalog import Sources
from tierwise.sources.storage import materialize


@dataclass(frozen=True)
class FeaturePreparation:
    """Imputation, scaling and encoding parameters fitted on the training set.

    Each vector contains the scaled numeric features followed by the one-hot encoded categories.

    Attributes:
        fills: the imputation value (median or mode) for each column.
        spreads: the scaling divisor for each numeric feature, in vector order.
        categories: the categorical columns, in vector order.
        size: the feature vector length.
        levels: a lookup table of ``category``, ``level`` and one-hot index ``position``. It is
            never collected to the driver, so categorical columns may have any cardinality.
    """

    fills: Mapping[str, float | str]
    spreads: Mapping[str, float]
    categories: Sequence[str]
    size: int
    levels: DataFrame = field(compare=False)

    @classmethod
    def learn(cls, train_df: DataFrame, features: FeatureSet) -> "FeaturePreparation":
        """Fit the preprocessing parameters. The input must be deterministic across scans."""

        def fit_numeric() -> tuple[dict[str, float], dict[str, float]]:
            needs_imputation = features.numbers_have_gaps
            medians = (
                preprocessing.medians(train_df, features.numeric)
                if needs_imputation
                else {}
            )
            imputed_df = project(
                train_df, **{c: fill_nulls(c, medians) for c in features.numeric}
            )
            return medians, preprocessing.spreads(imputed_df, features.numeric)

        def fit_categorical() -> list:
            counts_df = materialize(
                preprocessing.level_counts(train_df, features.categorical)
            )
            compute_modes = partial(
                preprocessing.modes, counts_df, features.categorical
            )
            build_levels = partial(preprocessing.level_table, counts_df)
            return run_concurrently(
                train_df.sparkSession, [compute_modes, build_levels, counts_df.count]
            )

        (medians, stddevs), (modes, levels_df, num_levels) = run_concurrently(
            train_df.sparkSession, [fit_numeric, fit_categorical]
        )
        size = len(stddevs) + num_levels
        return cls(
            medians | modes, stddevs, list(features.categorical), size, levels_df
        )

    def with_vectors(self, df: DataFrame) -> DataFrame:
        """Append the sparse vector ``features`` and materialize the result as a scratch table."""
        return materialize_vectors(self.with_features(df))

    def with_features(self, df: DataFrame) -> DataFrame:
        """Append the sparse vector ``features`` as a plain struct, without materializing it.

        Unseen categories are encoded as all zeros. The struct matches the Parquet layout of MLlib
        vectors, so no dense array is ever built. Numeric features are scaled with ``zip_with``
        because one division per column generates code too large for the JVM to compile.
        """
        category_exprs = {
            f"_position_{c}": fill_nulls(c, self.fills) for c in self.categories
        }
        numeric_exprs = [f"double({fill_nulls(c, self.fills)})" for c in self.spreads]
        stddevs = array(map(double, self.spreads.values()))
        one_hot_indices = array(
            f"coalesce({len(numeric_exprs)} + {c}, -1)" for c in category_exprs
        )
        encoded_df = extend(
            preprocessing.with_level_indices(df, self.levels, category_exprs),
            _set=f"array_remove(CAST({one_hot_indices} AS array<int>), -1)",
            _places=f"concat({array(map(str, range(len(numeric_exprs))))}, _set)",
            _values=f"""concat(zip_with({array(numeric_exprs)}, {stddevs}, (_x, _by) -> _x / _by),
                               array_repeat(1D, size(_set)))""",
        )
        vector = f"struct(0Y AS type, {self.size} AS size, _places AS indices, _values AS values)"
        return project(encoded_df, *df.columns, features=vector)

    def by_term(self, value_col: str, values: Sequence[float]) -> DataFrame:
        """Pair the value at each vector index with its ``feature`` and ``category_level``."""
        numeric_rows = [
            (column, "", value) for column, value in zip(self.spreads, values)
        ]
        schema = f"feature string, category_level string, {value_col} double"
        categorical_df = project(
            self.levels.withColumn(
                "figures", double_array_literal(values[len(numeric_rows) :])
            ),
            feature=f"string({literal_at(self.categories, 'category')})",
            category_level="level",
            **{value_col: "figures[position]"},
        )
        return literal_table(self.levels.sparkSession, numeric_rows, schema).union(
            categorical_df
        )


def materialize_vectors(df: DataFrame) -> DataFrame:
    """Materialize a scratch table and read its ``features`` struct back as an MLlib vector."""
    vector_field = StructField("features", VectorUDT())
    read_schema = StructType(
        [vector_field if column.name == "features" else column for column in df.schema]
    )
    return materialize(df, read_as=read_schema)


def feature_entries(df: DataFrame) -> Column:
    """Return ``features`` (a vector or struct) as a struct with ``indices`` and ``values``."""
    is_vector = isinstance(df.schema["features"].dataType, VectorUDT)
    return F.unwrap_udt("features") if is_vector else F.col("features")


def class_sizes(df: DataFrame, label_col: str) -> tuple[int, int]:
    """Return the row counts for label 0 and label 1."""
    return tuple(
        project(df, f"count_if({label_col} = 0)", f"count_if({label_col} = 1)").first()
    )


@dataclass(frozen=True)
class ModellingSet:
    """A labelled customer dataset for training and evaluating a classifier.

    Attributes:
        customers: the customers with ``is_test`` and, on training rows, ``sample_weight``.
        label: name of the binary target column.
        preparation: the fitted preprocessing used to build ``features``.
        class_sizes: training row counts for label 0 and label 1.
    """

    customers: DataFrame
    label: str
    preparation: FeaturePreparation
    class_sizes: tuple[int, int]

    @cached_property
    def rows(self) -> DataFrame:
        """The customers with their ``features`` vector, materialized on first access."""
        return self.preparation.with_vectors(self.customers)

    @classmethod
    def of(
        cls, split_df: DataFrame, label_col: str, features: FeatureSet = MODEL_FEATURES
    ) -> "ModellingSet":
        """Build a dataset from rows with ``is_test``, fitting preprocessing on training rows only.

        Sample weights give both classes equal total weight and sum to the training row count.
        """
        train_df = split_df.filter("NOT is_test")
        preparation, counts = run_concurrently(
            split_df.sparkSession,
            [
                lambda: FeaturePreparation.learn(train_df, features),
                lambda: class_sizes(train_df, label_col),
            ],
        )
        class_weight = literal_at(
            (sum(counts) / (2 * max(count, 1)) for count in counts), label_col
        )
        weighted_df = extend(
            split_df, sample_weight=f"IF(is_test, NULL, {class_weight})"
        )
        return cls(weighted_df, label_col, preparation, counts)


def proxy_modelling_set(sources: Sources, rules: Rules) -> ModellingSet:
    """Build the proxy-labelled dataset for all customers, with a train/test split."""
    split_df = with_train_test_split(
        build_proxy_table(build_customer_features(sources), rules),
        "target_proxy",
        rules,
    )
    return ModellingSet.of(split_df, "target_proxy")


def prepared_feature_vectors(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Return each customer's feature vector and, for training rows, the class-balancing weight."""
    return proxy_modelling_set(Sources(spark, data_dir), rules).rows.select(
        "numero_id",
        "target_proxy",
        "is_test",
        vector_to_array("features").alias("features"),
        "sample_weight",
    )
