"""Streaming tables built from app events and pilot contacts, which can be late or duplicated.

Memberships and conversions depend on the order of a customer's events, and a late event can fall
anywhere in that order. Their history is therefore stored in a table rather than Spark's per-key
state, which would hold a customer's entire history in one value. Each micro-batch recomputes only
the affected customers, using running aggregates that distribute even a hot key across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.functions.numeric import sum_or_zero
from tierwise.operators.frames import aggregate, extend, project, union
from tierwise.operators.running import (
    descending,
    running_min,
    running_sum,
    with_running_aggregates,
)
from tierwise.sources.keyed_table import KeyedTable
from tierwise.sources.schemas import DEPOSIT, JOIN, LEAVE, TREATED, WITHDRAWAL
from tierwise.sources.storage import materialize
from tierwise.streaming.live_table import GROWING_STATE_SETTINGS, LiveTable

SERVICE_KPIS = "kpis_servicio"
MEMBERSHIPS = "afiliaciones"
CONVERSIONS = "conversiones"

# Default tier for events whose customer is not in the scored base.
NO_TIER = "sin_base"

# Attribution window: a contact converts if a sign-up follows within this many days.
CONVERSION_DAYS = 30

_KPIS = {
    "joins": f"count_if(tipo = '{JOIN}')",
    "leaves": f"count_if(tipo = '{LEAVE}')",
    "deposited": sum_or_zero("monto", where=f"tipo = '{DEPOSIT}'"),
    "withdrawn": sum_or_zero("monto", where=f"tipo = '{WITHDRAWAL}'"),
}
_KPI_SCHEMA = {
    "event_month": "date",
    "segmento_prioridad": "string",
    "joins": "bigint",
    "leaves": "bigint",
    "deposited": "double",
    "withdrawn": "double",
}
_MEMBERSHIP_SCHEMA = {
    "numero_id": "bigint",
    "is_member": "boolean",
    "last_evento_id": "bigint",
    "first_join_day": "date",
    "memberships": "bigint",
}
_CONVERSION_SCHEMA = {
    "contacto_id": "bigint",
    "numero_id": "bigint",
    "canal": "string",
    "evento_id": "bigint",
    "seconds_to_join": "bigint",
}
_HAS_CUSTOMER_AND_TIME = "numero_id IS NOT NULL AND ts IS NOT NULL"


def live_net_deposits_by_tier(
    events: DataFrame, tiers: DataFrame, output_dir: str
) -> LiveTable:
    """Aggregate deduplicated sign-ups, cancellations, deposits and withdrawals by month and tier.

    ``tiers`` has one row per customer. Each batch is pre-aggregated by customer and month before
    the tier lookup, so a high-volume customer does not skew the join. Spark broadcasts that
    aggregate if its files are small, in which case ``tiers`` is scanned but never shuffled.
    """
    key = ["event_month", "segmento_prioridad"]
    table = KeyedTable(
        events.sparkSession, f"{output_dir}/{SERVICE_KPIS}", _KPI_SCHEMA, key
    )
    is_kpi_event = F.col("tipo").isin(JOIN, LEAVE, DEPOSIT, WITHDRAWAL)
    deduplicated_df = (
        events.filter(is_kpi_event)
        .filter("ts IS NOT NULL")
        .dropDuplicates(["evento_id"])
    )

    def compute_updates(batch_df: DataFrame, _: str) -> DataFrame:
        month_expr = "trunc(date(ts), 'MM') AS event_month"
        activity_df = materialize(aggregate(batch_df, "numero_id", month_expr, **_KPIS))
        matched_tiers_df = tiers.join(activity_df, "numero_id", "left_semi")
        increments_df = project(
            matched_tiers_df.join(activity_df, "numero_id", "right"),
            "event_month",
            *_KPIS,
            segmento_prioridad=f"coalesce(segmento_prioridad, '{NO_TIER}')",
        )
        return aggregate(
            union([table.read(), increments_df]),
            *key,
            **{k: f"sum({k})" for k in _KPIS},
        )

    return LiveTable(deduplicated_df, table, compute_updates, GROWING_STATE_SETTINGS)


def _append_and_read_history(
    history: KeyedTable, batch_df: DataFrame, label: str
) -> DataFrame:
    """Upsert the batch into the history table and return the full history of its customers."""
    history.upsert(label, batch_df.distinct())
    # Materialize the ids so that Spark knows their size and can broadcast a small set.
    affected_ids_df = materialize(
        project(history.written_by(label), "numero_id").distinct()
    )
    return materialize(history.read(matching=affected_ids_df))


def compute_memberships(membership_events: DataFrame) -> DataFrame:
    """Compute each customer's membership from deduplicated events with a boolean ``joined``.

    Sign-ups preceded by the same number of cancellations belong to the same membership.
    """
    running_counts_df = with_running_aggregates(
        membership_events,
        {"departures": running_sum("int(NOT joined)")},
        order=["ts", "evento_id"],
        by=["numero_id"],
    )
    last_event = "max(struct(ts, evento_id, joined))"
    return aggregate(
        running_counts_df,
        "numero_id",
        is_member=f"{last_event}.joined",
        last_evento_id=f"{last_event}.evento_id",
        first_join_day="date(min(IF(joined, ts, NULL)))",
        memberships="count(DISTINCT IF(joined, departures, NULL))",
    )


def live_app_membership(events: DataFrame, output_dir: str) -> LiveTable:
    """Track each customer's current membership status, first sign-up date and membership count."""
    spark = events.sparkSession
    path = f"{output_dir}/{MEMBERSHIPS}"
    membership_events = project(
        events.filter(f"{_HAS_CUSTOMER_AND_TIME} AND tipo IN ('{JOIN}', '{LEAVE}')"),
        "numero_id",
        "evento_id",
        "ts",
        joined=f"tipo = '{JOIN}'",
    )
    key = ["numero_id", "evento_id"]
    history = KeyedTable(spark, f"{path}/history", dict(membership_events.dtypes), key)
    return LiveTable(
        membership_events,
        KeyedTable(spark, path, _MEMBERSHIP_SCHEMA, ["numero_id"]),
        lambda batch_df, label: compute_memberships(
            _append_and_read_history(history, batch_df, label)
        ),
    )


def attribute_conversions(
    timeline: DataFrame, days: int = CONVERSION_DAYS
) -> DataFrame:
    """Match each contact to the next sign-up within the attribution window, if any.

    ``timeline`` holds deduplicated contacts and sign-ups, each with its own id set and the other
    null. A running minimum in descending time order finds every contact's next sign-up without a
    many-to-many join between a customer's contacts and sign-ups.
    """
    next_sign_up_df = with_running_aggregates(
        timeline,
        {
            "next_join": running_min(
                "IF(evento_id IS NULL, NULL, struct(ts, evento_id))"
            )
        },
        order=[descending("ts"), "contacto_id", "evento_id"],
        by=["numero_id"],
    )
    contacts = extend(
        next_sign_up_df.filter("contacto_id IS NOT NULL"),
        wait="next_join.ts - ts",
        in_time=f"wait <= INTERVAL {days} DAYS",
    )
    return project(
        contacts,
        "contacto_id",
        "numero_id",
        "canal",
        evento_id="IF(in_time, next_join.evento_id, NULL)",
        seconds_to_join="IF(in_time, wait DIV INTERVAL 1 SECOND, NULL)",
    )


def live_contact_conversions(
    contacts: DataFrame, events: DataFrame, output_dir: str, days: int = CONVERSION_DAYS
) -> LiveTable:
    """Track each campaign contact and its attributed sign-up, regardless of arrival order."""
    spark = events.sparkSession
    path = f"{output_dir}/{CONVERSIONS}"
    treated_contacts = contacts.filter(f"grupo = '{TREATED}'").drop("grupo")
    sign_ups = events.filter(f"tipo = '{JOIN}'").drop("tipo", "monto")
    timeline = union([treated_contacts, sign_ups]).filter(_HAS_CUSTOMER_AND_TIME)
    key = ["numero_id", "contacto_id", "evento_id"]
    history = KeyedTable(spark, f"{path}/history", dict(timeline.dtypes), key)
    return LiveTable(
        timeline,
        KeyedTable(spark, path, _CONVERSION_SCHEMA, ["contacto_id"]),
        lambda batch_df, label: attribute_conversions(
            _append_and_read_history(history, batch_df, label), days
        ),
    )
