"""Proxy label for adoption, used until real adoption data is available."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.operators.frames import aggregate, project
from tierwise.operators.quantiles import Quantile, with_quantiles
from tierwise.plans.customers import (
    CAPACITY,
    INVESTMENT_TOTALS,
    build_customer_features,
)
from tierwise.rules import RULES, Rules
from tierwise.sources.catalog import Sources
from tierwise.sources.storage import materialize

PROXY_INPUTS = (
    *CAPACITY,
    *INVESTMENT_TOTALS,
    "tiene_productos_inversion",
    "tiene_productos_ahorro",
)


def with_proxy_label(inputs: DataFrame, rules: Rules) -> DataFrame:
    """Add both profile flags and ``target_proxy`` to a materialized customer DataFrame.

    An ``inversionista`` is an active investor with positive disposable income. A ``prospecto``
    holds only savings products but ranks high in both income and wealth. Percentiles are computed
    over all customers, so when few invest, the current and historical balance thresholds are 0 and
    every investor with a non-negative balance meets them.
    """
    thresholds = {
        "balance_bar": Quantile("inversion_saldo_last", rules.proxy.balance_level),
        "history_bar": Quantile("inversion_saldo_hist", rules.proxy.history_level),
        "income_bar": Quantile(
            "ingreso_disponible_mensual", rules.proxy.capacity_level
        ),
        "wealth_bar": Quantile("riqueza_neta", rules.proxy.capacity_level),
    }
    return project(
        with_quantiles(inputs, thresholds),
        *inputs.columns,
        inversionista=f"""int(
            tiene_productos_inversion = 1 AND ingreso_disponible_mensual > 0 AND (
                inversion_meses >= {rules.proxy.min_months}
                OR inversion_saldo_last >= balance_bar
                OR inversion_saldo_hist >= history_bar))""",
        prospecto="""int(
            tiene_productos_inversion = 0 AND tiene_productos_ahorro = 1
            AND ingreso_disponible_mensual >= income_bar AND riqueza_neta >= wealth_bar)""",
        target_proxy="greatest(inversionista, prospecto)",
    )


def label_customers(features: DataFrame, rules: Rules, *extra_cols: str) -> DataFrame:
    """Compute each customer's proxy label, passing through ``extra_cols``."""
    inputs = materialize(
        project(features, *dict.fromkeys(["numero_id", *extra_cols, *PROXY_INPUTS]))
    )
    return with_proxy_label(inputs, rules)


def proxy_label(spark: SparkSession, data_dir: str, rules: Rules = RULES) -> DataFrame:
    """Return each customer's proxy label and the profile flags it is derived from."""
    features = build_customer_features(Sources(spark, data_dir), with_estimate=False)
    labelled = label_customers(features, rules)
    return project(labelled, "numero_id", "inversionista", "prospecto", "target_proxy")


def proxy_class_balance(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Return the size and balanced class weight of each label class."""
    return aggregate(
        proxy_label(spark, data_dir, rules),
        "target_proxy",
        customers="count(*)",
        share="count(*) / sum(count(*)) OVER ()",
        inversionistas="sum(inversionista)",
        prospectos="sum(prospecto)",
        class_weight="avg(count(*)) OVER () / count(*)",
    )
