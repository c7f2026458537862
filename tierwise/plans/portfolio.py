"""Customer portfolio analysis by product holdings, priority tier and commercial segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.operators.frames import aggregate, project
from tierwise.operators.quantiles import Groups, Quantile, with_quantiles
from tierwise.operators.running import (
    descending,
    running_count,
    with_running_aggregates,
)
from tierwise.plans.customers import left_join_by_customer
from tierwise.plans.ledgers import drop_null_ids
from tierwise.plans.scoring import build_scoring_features, tier_customers
from tierwise.rules import RULES, TIERS, Rules
from tierwise.sources.catalog import Sources
from tierwise.sources.schemas import INVESTMENT_LEDGERS, LEDGERS, SAVINGS_LEDGERS

TOP_PER_SEGMENT = 100


def product_holdings(sources: Sources) -> DataFrame:
    """Return one row per customer with a 0/1 ``has_<ledger>`` flag per ledger. Reads only IDs."""
    customers = project(sources.table("clientes"), "numero_id").distinct()
    holdings = aggregate(
        drop_null_ids(sources.snapshots()),
        "numero_id",
        **{ledger.table: f"max(int(ledger = '{ledger.table}'))" for ledger in LEDGERS},
    )
    flags = {
        f"has_{ledger.table}": f"coalesce({ledger.table}, 0)" for ledger in LEDGERS
    }
    return project(left_join_by_customer(customers, holdings), "numero_id", **flags)


def portfolio_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the customer count, product penetration and share of negative IDs."""
    investment_flags = ", ".join(f"has_{ledger.table}" for ledger in INVESTMENT_LEDGERS)
    savings_flags = ", ".join(f"has_{ledger.table}" for ledger in SAVINGS_LEDGERS)
    return aggregate(
        product_holdings(Sources(spark, data_dir)),
        customers="count(*)",
        share_investment=f"avg(greatest({investment_flags}))",
        share_savings=f"avg(greatest({savings_flags}))",
        share_invesbot="avg(has_invesbot)",
        share_negative_id="avg(IF(numero_id < 0, 1, 0))",
    )


def tier_profile(spark: SparkSession, data_dir: str, rules: Rules = RULES) -> DataFrame:
    """Return each tier's customer share, exact median income and wealth, and investment history."""
    with_medians = with_quantiles(
        tier_customers(
            build_scoring_features(Sources(spark, data_dir)), rules, "usa_invesbot"
        ),
        {
            "median_income": Quantile("ingreso_disponible_mensual", 0.5),
            "median_wealth": Quantile("riqueza_neta", 0.5),
        },
        within=Groups("segmento_prioridad", TIERS),
    )
    return aggregate(
        with_medians,
        "segmento_prioridad",
        customers="count(*)",
        customer_share="count(*) / sum(count(*)) OVER ()",
        median_ingreso_disponible="any_value(median_income)",
        median_riqueza_neta="any_value(median_wealth)",
        share_investment="avg(tiene_productos_inversion)",
        share_invesbot="avg(usa_invesbot)",
        mean_investment_months="avg(inversion_meses)",
    )


def segment_tier_concentration(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Count customers by tier in each commercial segment and rank segments by their Alta share.

    Segments are free text, so low cardinality is not assumed.
    """
    segments = aggregate(
        tier_customers(
            build_scoring_features(Sources(spark, data_dir)), rules, "desc_segmento"
        ),
        "desc_segmento",
        customers="count(*)",
        **{tier.lower(): f"count_if(segmento_prioridad = '{tier}')" for tier in TIERS},
        share_alta="count_if(segmento_prioridad = 'Alta') / count(*)",
    )
    order_by = [descending("share_alta"), "desc_segmento"]
    numbered = with_running_aggregates(segments, {"place": running_count()}, order_by)
    ranks = aggregate(numbered, "share_alta", share_rank="int(min(place))")
    lift = (
        F.col("share_alta")
        / aggregate(numbered, share="sum(alta) / sum(customers)").scalar()
    )
    ranked = numbered.join(ranks, "share_alta")
    return ranked.select(*segments.columns, lift.alias("lift"), "share_rank")


def top_customers_per_segment(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = RULES,
    count: int = TOP_PER_SEGMENT,
) -> DataFrame:
    """Return the top-scoring customers in each commercial segment, for its account managers.

    Spark applies the rank limit within each task before the shuffle, so even a skewed segment
    shuffles only ``count`` rows per task.
    """
    tiered = tier_customers(
        build_scoring_features(Sources(spark, data_dir)), rules, "desc_segmento"
    )
    return project(
        drop_null_ids(tiered),
        "desc_segmento",
        """row_number() OVER (
            PARTITION BY desc_segmento
            ORDER BY score_adopcion DESC, monto_potencial_12m DESC, numero_id) AS list_rank""",
        "numero_id",
        "score_adopcion",
        "segmento_prioridad",
        "monto_potencial_12m",
    ).filter(f"list_rank <= {count}")
