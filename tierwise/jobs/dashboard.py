"""Build the aggregate cube for the business dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.functions.literals import literal
from tierwise.operators.frames import aggregate, project
from tierwise.plans.scoring import build_scoring_features, tier_customers
from tierwise.rules import RULES, Rules
from tierwise.sources.catalog import Sources
from tierwise.sources.sinks import publish_table
from tierwise.sources.storage import resolve_output_dir, releases_scratch

DASHBOARD_CUBE = "cubo_tablero"

_CUSTOMER_DIMENSIONS = ("desc_segmento", "grupo_edad", "desc_genero")
DIMENSIONS = ("segmento_prioridad", *_CUSTOMER_DIMENSIONS)


def build_cube(tiered_df: DataFrame) -> DataFrame:
    """Aggregate customer count, score and amounts for each grouping set, named in ``grouped_by``.

    The cube expands each input row into 16, so customers are pre-aggregated by all dimensions.
    """
    aggregated_df = aggregate(
        tiered_df,
        *DIMENSIONS,
        members="count(*)",
        scores="sum(score_adopcion)",
        amount="sum(monto_potencial_12m)",
        conservative="sum(monto_potencial_12m_conservador)",
    )
    grouping_labels = ", ".join(
        f"IF(grouping({name}) = 0, {literal(name)}, NULL)" for name in DIMENSIONS
    )
    cube_df = aggregated_df.cube(*DIMENSIONS).agg(
        F.expr(f"concat_ws(',', {grouping_labels}) AS subset"),
        F.expr("sum(members) AS customers"),
        F.expr("sum(scores) / sum(members) AS score_promedio"),
        F.expr("sum(amount) AS monto_total"),
        F.expr("sum(conservative) AS monto_conservador_total"),
    )
    return project(
        cube_df, "IF(subset = '', 'total', subset) AS grouped_by", "* EXCEPT (subset)"
    )


@releases_scratch
def dashboard_cube(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = RULES,
) -> DataFrame:
    """Write and return the metrics by tier, segment, age group and gender, with all subtotals."""
    features_df = build_scoring_features(Sources(spark, data_dir))
    tiered_df = tier_customers(features_df, rules, *_CUSTOMER_DIMENSIONS)
    return publish_table(
        build_cube(tiered_df),
        f"{resolve_output_dir(spark, output_dir)}/{DASHBOARD_CUBE}",
    )
