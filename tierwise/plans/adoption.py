"""Post-launch evaluation of the score, tiers and proxy label against observed adoption."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.functions.literals import double, literal
from tierwise.functions.numeric import sum_or_zero
from tierwise.operators.frames import (
    aggregate,
    extend,
    project,
    summary_rows,
    explode_records,
)
from tierwise.operators.metrics import (
    DECISION_THRESHOLD,
    TOP_DECILE_LEVEL,
    compute_auc,
    classification_metrics,
)
from tierwise.operators.quantiles import Quantile, exact_quantiles
from tierwise.operators.running import (
    SortKey,
    descending,
    running_count,
    with_running_aggregates,
)
from tierwise.plans.customers import (
    left_join_by_customer,
    build_customer_features,
    with_listed_flag,
)
from tierwise.plans.ledgers import drop_null_ids
from tierwise.plans.portfolio import product_holdings
from tierwise.plans.proxy import label_customers
from tierwise.plans.scoring import (
    score_customers,
    build_scoring_features,
    tier_customers,
)
from tierwise.rules import RULES, Rules
from tierwise.sources.catalog import Sources
from tierwise.sources.schemas import (
    CONTROL,
    DEPOSIT,
    JOIN,
    LEDGERS,
    TREATED,
    WITHDRAWAL,
)

# Signed event amount: positive for deposits, negative for withdrawals, null otherwise.
_NET_DEPOSIT = (
    f"CASE tipo WHEN '{DEPOSIT}' THEN monto WHEN '{WITHDRAWAL}' THEN -monto END"
)

# Group adoption rate over the overall rate. The window is unpartitioned: small aggregates only.
_ADOPTION_LIFT = (
    "try_divide(avg(adopted), sum(sum(adopted)) OVER () / sum(count(*)) OVER ())"
)


def with_adoption(customers: DataFrame, sources: Sources) -> DataFrame:
    """Add ``adopted``: 1 if the customer ever joined the app, regardless of later events."""
    signup_events = sources.table("app_eventos").filter(f"tipo = '{JOIN}'")
    return with_listed_flag(customers, "adopted", signup_events)


def with_net_deposits(customers: DataFrame, sources: Sources) -> DataFrame:
    """Add ``captured``: the customer's deposits minus withdrawals, after deduplicating events."""
    events = drop_null_ids(sources.table("app_eventos"))
    transactions = events.filter(f"tipo IN ('{DEPOSIT}', '{WITHDRAWAL}')")
    signed_amounts = project(transactions, "evento_id", "numero_id", net=_NET_DEPOSIT)
    net_deposits = aggregate(signed_amounts.distinct(), "numero_id", net="sum(net)")
    return project(
        left_join_by_customer(customers, net_deposits),
        *customers.columns,
        captured="coalesce(net, 0)",
    )


def scores_with_adoption(
    sources: Sources, rules: Rules, *extra_columns: str
) -> DataFrame:
    """Return each customer's score and its components, with ``adopted`` and ``extra_columns``."""
    features = with_adoption(build_scoring_features(sources), sources)
    return score_customers(features, rules, "adopted", *extra_columns)


def _auc_by_segment(sources: Sources, rules: Rules) -> DataFrame:
    scores_by_scope = explode_records(
        scores_with_adoption(sources, rules, "desc_segmento"),
        [
            {"scope": "'all'", "desc_segmento": "string(NULL)"},
            {"scope": "'segment'", "desc_segmento": "desc_segmento"},
        ],
        keep=["score_adopcion", "adopted"],
    )
    return compute_auc(
        scores_by_scope, "score_adopcion", "adopted", by=["scope", "desc_segmento"]
    )


def score_auc_roc(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Compute the score's exact ROC AUC, overall and per commercial segment."""
    auc_df = _auc_by_segment(Sources(spark, data_dir), rules)
    return project(
        auc_df, "scope", "desc_segmento", "positives", "negatives", "auc_roc"
    )


def score_average_precision(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Compute the score's exact average precision, overall and per commercial segment."""
    auc_df = _auc_by_segment(Sources(spark, data_dir), rules)
    return project(
        auc_df,
        "scope",
        "desc_segmento",
        "positives + negatives AS customers",
        "positives",
        "auc_pr",
    )


def score_cut_metrics(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 at the 0.5 and top-decile thresholds."""
    scored_df = scores_with_adoption(Sources(spark, data_dir), rules)
    top_decile = Quantile("score_adopcion", TOP_DECILE_LEVEL)
    thresholds = {
        "half": DECISION_THRESHOLD,
        "top10": exact_quantiles(scored_df, [top_decile])[top_decile],
    }
    return summary_rows(
        scored_df,
        (
            {"cut_name": literal(name), "threshold": double(threshold)}
            | classification_metrics(
                f"score_adopcion >= {double(threshold)}", "adopted"
            )
            for name, threshold in thresholds.items()
        ),
    )


def score_gains_by_decile(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Compute cumulative gains and lift per score decile, with the highest scores in decile 1."""
    scored_df = scores_with_adoption(Sources(spark, data_dir), rules)
    ranked_df = with_running_aggregates(
        project(scored_df, "numero_id", "score_adopcion", "adopted"),
        {"place": running_count()},
        order=[descending("score_adopcion"), SortKey("numero_id", nulls_last=True)],
    )
    return aggregate(
        extend(
            ranked_df,
            decile=f"int(10 * (place - 1) DIV {max(scored_df.count(), 1)}) + 1",
        ),
        "decile",
        customers="count(*)",
        adopters="sum(adopted)",
        min_score="min(score_adopcion)",
        max_score="max(score_adopcion)",
        cumulative_recall=(
            "try_divide(sum(sum(adopted)) OVER (ORDER BY decile), sum(sum(adopted)) OVER ())"
        ),
        lift=_ADOPTION_LIFT,
    )


def proxy_vs_observed_adoption(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Compute observed adoption for the two proxy label profiles and for all other customers."""
    sources = Sources(spark, data_dir)
    features = with_adoption(
        build_customer_features(sources, with_estimate=False), sources
    )
    profiles = extend(
        label_customers(features, rules, "adopted"),
        profile="""CASE WHEN inversionista = 1 THEN 'inversionista'
                        WHEN prospecto = 1 THEN 'prospecto' ELSE 'ninguno' END""",
    )
    return aggregate(
        profiles,
        "profile",
        customers="count(*)",
        adopters="sum(adopted)",
        adoption_rate="avg(adopted)",
        share_of_adopters="try_divide(sum(adopted), sum(sum(adopted)) OVER ())",
        lift=_ADOPTION_LIFT,
    )


def product_holding_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer count and adoption rate per observed combination of the five products."""
    sources = Sources(spark, data_dir)
    return aggregate(
        with_adoption(product_holdings(sources), sources),
        *(f"has_{ledger.table}" for ledger in LEDGERS),
        customers="count(*)",
        customer_share="count(*) / sum(count(*)) OVER ()",
        adopters="sum(adopted)",
        adoption_rate="avg(adopted)",
    )


def adoption_kpis_by_tier(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Compute adoption and captured versus estimated amounts per priority tier."""
    sources = Sources(spark, data_dir)
    features = with_net_deposits(
        with_adoption(build_scoring_features(sources), sources), sources
    )
    tier_metrics = aggregate(
        tier_customers(features, rules, "adopted", "captured"),
        "segmento_prioridad",
        customers="count(*)",
        adopters="sum(adopted)",
        adoption_rate="avg(adopted)",
        estimated="sum(monto_potencial_12m)",
        estimated_conservative="sum(monto_potencial_12m_conservador)",
        captured="sum(captured)",
    )
    return extend(
        tier_metrics, capture_ratio="try_divide(captured, estimated_conservative)"
    )


def captured_by_cohort(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Compare each cohort's cumulative net deposits with its conservative 12-month estimate.

    Returns one row per cohort (month of first signup) and month with a signup or transaction.
    An overall total would mix members with very different tenures.
    """
    sources = Sources(spark, data_dir)
    event_filter = f"ts IS NOT NULL AND tipo IN ('{JOIN}', '{DEPOSIT}', '{WITHDRAWAL}')"
    monthly_activity = aggregate(
        drop_null_ids(sources.table("app_eventos")).filter(event_filter).distinct(),
        "numero_id",
        "trunc(date(ts), 'MM') AS month",
        joined=f"bool_or(tipo = '{JOIN}')",
        moved_money=f"bool_or(tipo != '{JOIN}')",
        net=f"sum({_NET_DEPOSIT})",
    )
    first_signup_month = "min(IF(joined, month, NULL)) OVER (PARTITION BY numero_id)"
    member_activity = extend(monthly_activity, cohort_month=first_signup_month).filter(
        "month >= cohort_month"
    )
    cohort_activity = aggregate(
        member_activity.join(
            tier_customers(build_scoring_features(sources), rules), "numero_id"
        ),
        "cohort_month",
        "int(months_between(month, cohort_month)) AS months_since_join",
        present="count(*)",
        estimate="sum(monto_potencial_12m_conservador)",
        active="count_if(moved_money)",
        net=sum_or_zero("net"),
    )
    # Every member appears in the signup month, so the first row has the cohort's size and estimate.
    cohort_window = "OVER (PARTITION BY cohort_month ORDER BY months_since_join)"
    cohorts = project(
        cohort_activity,
        "cohort_month",
        "months_since_join",
        members=f"first(present) {cohort_window}",
        estimated_conservative=f"first(estimate) {cohort_window}",
        active_members="active",
        captured="net",
        cumulative_captured=f"sum(net) {cohort_window}",
    )
    return extend(
        cohorts, capture_ratio="try_divide(cumulative_captured, estimated_conservative)"
    )


def pilot_uplift_by_tier(
    spark: SparkSession, data_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Estimate the adoption uplift from contacting customers per tier, with its standard error.

    Customers listed in both the treatment and control groups are ambiguous and are excluded.
    """
    sources = Sources(spark, data_dir)
    assignments = drop_null_ids(sources.table("piloto")).filter(
        f"grupo IN ('{TREATED}', '{CONTROL}')"
    )
    arms = aggregate(
        assignments,
        "numero_id",
        is_treated=f"bool_and(grupo = '{TREATED}')",
        is_control=f"bool_and(grupo = '{CONTROL}')",
    )
    features = left_join_by_customer(
        with_adoption(build_scoring_features(sources), sources), arms
    )
    tiered_df = tier_customers(features, rules, "adopted", "is_treated", "is_control")
    tier_counts = aggregate(
        tiered_df.filter("is_treated OR is_control"),
        "segmento_prioridad",
        treated="count_if(is_treated)",
        treated_adopters=sum_or_zero("adopted", where="is_treated"),
        controls="count_if(is_control)",
        control_adopters=sum_or_zero("adopted", where="is_control"),
    )
    return extend(
        tier_counts,
        p="try_divide(treated_adopters, treated)",
        q="try_divide(control_adopters, controls)",
        uplift="p - q",
        std_error="sqrt(try_divide(p * (1 - p), treated) + try_divide(q * (1 - q), controls))",
    ).drop("p", "q")
