"""Adoption classifiers: logistic regression and random forest."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.functions.literals import double
from tierwise.functions.numeric import total, clip_to_unit_interval
from tierwise.models.forest import BinnedForest
from tierwise.models.preparation import (
    FeaturePreparation,
    ModellingSet,
    feature_entries,
    proxy_modelling_set,
    materialize_vectors,
)
from tierwise.operators.frames import double_array_literal, extend, project
from tierwise.rules import RULES, Rules
from tierwise.sources import storage
from tierwise.sources.catalog import MissingSourceError, Sources
from tierwise.sources.sinks import publish_table, read_document, write_document

LOGISTIC, FOREST = "logistic", "random_forest"
_MLLIB_MODELS = {LOGISTIC: LogisticRegressionModel, FOREST: RandomForestRegressionModel}

# Above this many training rows, use BinnedForest instead. MLlib's forest stores about 2 KB plus one
# bin per category level for each row, and each of its small tasks shuffles sums for all nodes.
MLLIB_FOREST_ROWS = 50_000


class MissingClassError(ValueError):
    """Raised when the training data does not contain both label classes."""


@dataclass(frozen=True)
class AdoptionModel:
    """A fitted classifier and the feature preprocessing it was trained with."""

    name: str
    preparation: FeaturePreparation
    fitted: LogisticRegressionModel | RandomForestRegressionModel | BinnedForest

    def with_probability(
        self, rows: DataFrame, output_col: str = "probability"
    ) -> DataFrame:
        """Add the positive-class probability, computing ``features`` first if it is missing."""
        if "features" in rows.columns:
            vectors = rows
        elif isinstance(self.fitted, RandomForestRegressionModel):
            vectors = self.preparation.with_vectors(rows)
        else:
            vectors = self.preparation.with_features(rows)
        if self.name == LOGISTIC:
            predictions_df = self._with_logistic_prediction(vectors)
        else:
            predictions_df = self.fitted.transform(vectors)
        return project(
            predictions_df,
            *rows.columns,
            **{output_col: clip_to_unit_interval("prediction")},
        )

    def importances(self) -> np.ndarray:
        """Return impurity-based importances by feature vector index. Forest models only."""
        if isinstance(self.fitted, BinnedForest):
            return self.fitted.importances()
        return self.fitted.featureImportances.toArray()

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier and its preprocessing to ``path``, overwriting any existing model."""
        if is_binned := isinstance(self.fitted, BinnedForest):
            self.fitted.save(spark, f"{path}/classifier")
        else:
            self.fitted.write().overwrite().save(f"{path}/classifier")
        preparation_params = dict(vars(self.preparation))
        publish_table(preparation_params.pop("levels"), f"{path}/levels")
        metadata = {
            "name": self.name,
            "binned": is_binned,
            "preparation": preparation_params,
        }
        write_document(spark, metadata, f"{path}/card")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AdoptionModel":
        """Load a model written by :meth:`save`, raising if it is missing or partially written."""
        required_paths = (
            f"{path}/{subdir}" for subdir in ("classifier/data", "levels", "card")
        )
        metadata = read_document(spark, f"{path}/card")
        if metadata is None or not storage.is_committed(spark, *required_paths):
            raise MissingSourceError(
                f"No finished model at {path}; train and save one first"
            )
        if metadata.get("binned"):
            fitted = BinnedForest.load(spark, f"{path}/classifier")
        else:
            fitted = _MLLIB_MODELS[metadata["name"]].load(f"{path}/classifier")
        levels_df = spark.read.parquet(f"{path}/levels")
        return cls(
            metadata["name"],
            FeaturePreparation(**metadata["preparation"], levels=levels_df),
            fitted,
        )

    def _with_logistic_prediction(self, vectors: DataFrame) -> DataFrame:
        """Score in SQL, with a product per numeric feature and a lookup per active one-hot index.

        MLlib's ``transform`` would serialise the training summary, and with it the session, to
        every task, which fails in a session that has ever used ``DataFrame.observe``.
        """
        weights = self.fitted.coefficients.toArray()
        num_numeric = len(self.preparation.spreads)
        numeric_terms = [
            f"_entries.values[{i}] * {double(weights[i])}" for i in range(num_numeric)
        ]
        categorical_terms = [
            f"coalesce(_weights[get(_entries.indices, {num_numeric + i})], 0)"
            for i in range(len(self.preparation.categories))
        ]
        log_odds = total(
            [double(self.fitted.intercept), *numeric_terms, *categorical_terms]
        )
        helper_cols = {
            "_entries": feature_entries(vectors),
            "_weights": double_array_literal(weights),
        }
        return extend(
            vectors.withColumns(helper_cols), prediction=f"1 / (1 + exp(-({log_odds})))"
        )


def require_both_classes(class_sizes: tuple[int, int], label: str) -> None:
    """Raise :class:`MissingClassError` if either class has no training rows."""
    for label_value, size in enumerate(class_sizes):
        if size == 0:
            raise MissingClassError(
                f"Training needs both classes; no row has {label} = {label_value}"
            )


def repartition_for_training(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition and sort by id so the layout is independent of input order and the cluster.

    MLlib samples per partition, so a reproducible fit needs a deterministic layout. Checkpointing
    preserves it after executor loss and truncates the lineage that every iteration would carry.
    """
    partitioned_df = rows.repartition(num_partitions, "numero_id").sortWithinPartitions(
        "numero_id"
    )
    return storage.checkpoint(partitioned_df)


def build_logistic_regression(
    label: str, size: int, rules: Rules
) -> LogisticRegression:
    """Build an estimator minimising total log loss on ``size`` rows plus half the squared L2 norm.

    MLlib averages the loss instead of summing it, so its objective is this one divided by ``size``.
    """
    return LogisticRegression(
        labelCol=label,
        regParam=1 / size,
        standardization=False,
        maxIter=rules.training.max_iterations,
    )


def _is_large(data: ModellingSet) -> bool:
    return sum(data.class_sizes) > MLLIB_FOREST_ROWS


def prepare_scoring_rows(data: ModellingSet) -> DataFrame:
    """Return the customers with ``features`` in the format expected by models fitted on ``data``.

    Only MLlib's forest needs materialised vectors. Large datasets compute their features on read
    to avoid copying every column.
    """
    return (
        data.preparation.with_features(data.customers) if _is_large(data) else data.rows
    )


def _weighted_vectors(data: ModellingSet) -> DataFrame:
    require_both_classes(data.class_sizes, data.label)
    train_df = prepare_scoring_rows(data).filter("NOT is_test")
    return project(
        train_df, "numero_id", data.label, "features", weight="sample_weight"
    )


def prepare_training_rows(data: ModellingSet, rules: Rules) -> DataFrame:
    """Return weighted training vectors, partitioned and checkpointed for reuse across fits.

    Only MLlib's forest needs small partitions, so large datasets get one partition per logistic
    regression task.
    """
    train_df = _weighted_vectors(data)
    num_rows = sum(data.class_sizes)
    if _is_large(data):
        return repartition_for_training(
            materialize_vectors(train_df), rules.training.logistic_tasks_for(num_rows)
        )
    return repartition_for_training(train_df, rules.training.partitions_for(num_rows))


def fit_logistic(
    data: ModellingSet, rules: Rules, rows: DataFrame | None = None
) -> AdoptionModel:
    """Fit a class-balanced, L2-penalised logistic regression on :func:`prepare_training_rows`."""
    train_df = prepare_training_rows(data, rules) if rows is None else rows
    num_rows = sum(data.class_sizes)
    estimator = build_logistic_regression(data.label, num_rows, rules).setWeightCol(
        "weight"
    )
    fitted = estimator.fit(
        train_df.coalesce(rules.training.logistic_tasks_for(num_rows))
    )
    return AdoptionModel(LOGISTIC, data.preparation, fitted)


def fit_forest(
    data: ModellingSet, rules: Rules, rows: DataFrame | None = None
) -> AdoptionModel:
    """Fit a class-balanced random forest with Gini splits on :func:`prepare_training_rows`.

    Large datasets use :class:`BinnedForest`. Small ones use MLlib's regression forest with the same
    hyperparameters. The variance of a 0/1 label is half its Gini impurity, so the splits are the
    same, and a leaf's mean is its weighted positive rate. MLlib's classifier would merge sibling
    leaves that predict the same class, which makes the ranking coarser.
    """
    if _is_large(data):
        train_df = _weighted_vectors(data) if rows is None else rows
        fitted = BinnedForest.fit(train_df, data, rules.training)
        return AdoptionModel(FOREST, data.preparation, fitted)
    train_df = prepare_training_rows(data, rules) if rows is None else rows
    estimator = RandomForestRegressor(
        labelCol=data.label,
        weightCol="weight",
        numTrees=rules.training.trees,
        maxDepth=rules.training.max_depth,
        minInstancesPerNode=rules.training.min_leaf_rows,
        featureSubsetStrategy="sqrt",
        seed=rules.training.seed,
        cacheNodeIds=True,
        checkpointInterval=10,
    )
    # Multiples of 1/4096 sum without floating-point error, so the order in which partial sums are
    # merged cannot break ties between equally good splits.
    rounded_df = train_df.withColumn("weight", F.expr("rint(weight * 4096) / 4096"))
    return AdoptionModel(FOREST, data.preparation, estimator.fit(rounded_df))


def logistic_adoption_model(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Fit a logistic regression on the proxy label and return each customer's probability."""
    data = proxy_modelling_set(Sources(spark, data_dir), rules)
    scored_df = fit_logistic(data, rules).with_probability(prepare_scoring_rows(data))
    return project(scored_df, "numero_id", "target_proxy", "is_test", "probability")


def forest_adoption_model(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Fit a random forest on the proxy label and return each customer's probability."""
    data = proxy_modelling_set(Sources(spark, data_dir), rules)
    scored_df = fit_forest(data, rules).with_probability(prepare_scoring_rows(data))
    return project(scored_df, "numero_id", "target_proxy", "is_test", "probability")
