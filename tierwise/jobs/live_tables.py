"""Update streaming tables from files in a landing directory."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import SparkSession

from tierwise.jobs.customer_scoring import read_scored_base
from tierwise.operators.frames import project
from tierwise.sources.keyed_table import KeyedTable
from tierwise.sources.schemas import INVESTMENT_LEDGERS
from tierwise.sources.storage import materialize
from tierwise.streaming import app_events, balances
from tierwise.streaming.feeds import Feeds
from tierwise.streaming.live_table import LiveTable


def _captured_by_tier(feeds: Feeds, output_dir: str) -> LiveTable:
    """Build the live net deposits table using the tiers the scoring job wrote to ``output_dir``."""
    base_df = read_scored_base(feeds.spark, output_dir)
    tiers_df = materialize(project(base_df, "numero_id", "segmento_prioridad"))
    return app_events.live_net_deposits_by_tier(
        feeds.table("app_eventos"), tiers_df, output_dir
    )


# Maps each streaming table name to a factory that builds it from its input feeds.
LIVE_TABLES: dict[str, Callable[[Feeds, str], LiveTable]] = {
    "monthly_balances": lambda feeds, output_dir: balances.live_monthly_balances(
        feeds.snapshots(), output_dir
    ),
    "investment_position": lambda feeds, output_dir: balances.live_investment_position(
        feeds.snapshots(INVESTMENT_LEDGERS), output_dir
    ),
    "latest_balance": lambda feeds, output_dir: balances.live_latest_balance(
        feeds.table("aho_cte"), output_dir
    ),
    "app_membership": lambda feeds, output_dir: app_events.live_app_membership(
        feeds.table("app_eventos"), output_dir
    ),
    "contact_conversions": lambda feeds, output_dir: app_events.live_contact_conversions(
        feeds.table("piloto"), feeds.table("app_eventos"), output_dir
    ),
    "captured_by_tier": _captured_by_tier,
}


def follow_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    table: str,
    every: str | None = None,
) -> KeyedTable:
    """Process all available files into a streaming table, resuming from its last checkpoint.

    If a trigger interval ``every`` is given, the query keeps processing new files until stopped.
    """
    feeds = Feeds(spark, data_dir)
    live_table = replace(
        LIVE_TABLES[table](feeds, output_dir), before_batch=feeds.check_arrivals
    )
    live_table.start(every).awaitTermination()
    return live_table.table
