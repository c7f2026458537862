"""Check that streaming tables match batch results regardless of arrival order or batching."""

import json
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import groupby

import pytest

from tests.banks import make_edge_case_tables, write_rows
from tests.comparing import assert_same_rows, run_sql
from tierwise.definitions import load_sql_definitions
from tierwise.jobs.customer_scoring import customer_scoring_job
from tierwise.jobs.live_tables import LIVE_TABLES, follow_feeds
from tierwise.sources.catalog import SourceSchemaError
from tierwise.sources.schemas import LEDGERS
from tierwise.streaming.feeds import Feeds

TABLES = make_edge_case_tables()
LEDGER_NAMES = [ledger.table for ledger in LEDGERS]

# Deduplicated events with non-null timestamps, sorted by event time and event ID.
EVENTS = sorted(
    {event for event in TABLES["app_eventos"] if event[2]}, key=lambda e: (e[2], e[0])
)


@pytest.fixture
def follow(spark, tmp_path, many_tasks):
    """Return a function that runs a streaming table over three micro-batches.

    The run simulates a crash between a sink write and its checkpoint commit.
    """
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "out"

    def write_batch(feeds, part):
        for feed in feeds:
            write_rows(
                landing_dir / f"{feed}.parquet" / f"{part}.parquet",
                feed,
                TABLES[feed][part::3],
            )

    def run_stream(name, *feeds):
        write_batch(feeds, 0)
        write_batch(feeds, 1)
        LIVE_TABLES[name](
            Feeds(spark, str(landing_dir), files_per_batch=1), str(output_dir)
        ).catch_up()
        (commits_dir,) = output_dir.glob("*/checkpoint/commits")
        for filename in ("1", ".1.crc"):
            (commits_dir / filename).unlink()
        write_batch(feeds, 2)
        table = follow_feeds(spark, str(landing_dir), str(output_dir), name)
        assert table.labels() == ["batch-0", "batch-1", "batch-2"]
        return table.read().collect()

    return run_stream


@pytest.fixture(scope="module")
def snapshots(odd_bank):
    return run_sql(odd_bank, load_sql_definitions()["snapshots"]).to_pylist()


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups.items()


def total(values):
    return sum((value for value in values if value is not None), 0.0)


def read_state_store_provider(tmp_path):
    """Return the state store provider class name from the checkpoint's offset log."""
    (offset_file,) = tmp_path.glob("out/*/checkpoint/offsets/2")
    conf = json.loads(offset_file.read_text().splitlines()[1])["conf"]
    return conf["spark.sql.streaming.stateStore.providerClass"].rpartition(".")[2]


def test_monthly_balances(spark, follow, snapshots, tmp_path):
    monthly_groups = group_rows(
        snapshots, lambda r: (r["ledger"], r["day"] and r["day"].replace(day=1))
    )
    expected = []
    for key, rows in monthly_groups:
        balances = [row["saldo"] for row in rows if row["saldo"] is not None]
        counts = (
            len(rows),
            len(rows) - len(balances),
            sum(balance < 0 for balance in balances),
        )
        expected.append((*key, *counts, total(balances), max(balances, default=None)))
    assert_same_rows(follow("monthly_balances", *LEDGER_NAMES), expected)
    assert len(list(tmp_path.glob("out/*/checkpoint/state/0/[0-9]*"))) == 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == "7"


def test_investment_position(spark, follow, odd_bank, tmp_path):
    expected = run_sql(
        odd_bank,
        f"""SELECT numero_id, sum(n_reg)::BIGINT, sum(saldo_sum), sum(saldo_last),
                   sum(n_meses)::BIGINT
            FROM ({load_sql_definitions()["ledger_features"]})
            WHERE ledger NOT IN ('aho_cte', 'bolsillos')
            GROUP BY numero_id""",
    )
    actual = follow("investment_position", *LEDGER_NAMES)
    assert_same_rows(actual, zip(*expected.to_pydict().values()))
    assert read_state_store_provider(tmp_path) == "RocksDBStateStoreProvider"
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_latest_balance(spark, follow, snapshots, tmp_path):
    savings_rows = [row for row in snapshots if row["ledger"] == "aho_cte"]
    valid_rows = [
        row for row in savings_rows if row["day"] and row["numero_id"] is not None
    ]
    expected = []
    for customer_id, rows in group_rows(valid_rows, lambda row: row["numero_id"]):
        candidates = [(row["day"], row["saldo"], row["producto"]) for row in rows]
        latest = max(
            candidates, key=lambda values: [(v is not None, v) for v in values]
        )
        expected.append((customer_id, *latest))
    assert_same_rows(follow("latest_balance", "aho_cte"), expected)
    quarantine_df = spark.read.parquet(
        str(tmp_path / "out" / "saldo_vigente_cuarentena")
    )
    assert quarantine_df.count() == len(savings_rows) - len(valid_rows)


def test_captured_by_tier(spark, follow, odd_bank, tmp_path):
    scored_df = customer_scoring_job(spark, odd_bank, str(tmp_path / "out"))
    tiers = dict(scored_df.select("numero_id", "segmento_prioridad").dropna().collect())
    event_types = ("afiliacion", "desafiliacion", "aporte", "retiro")
    expected = []
    for key, events in group_rows(
        (event for event in EVENTS if event[3] in event_types),
        lambda event: (event[2].date().replace(day=1), tiers.get(event[1], "sin_base")),
    ):
        sign_ups, cancellations, deposits, withdrawals = (
            [e[4] for e in events if e[3] == t] for t in event_types
        )
        expected.append(
            (
                *key,
                len(sign_ups),
                len(cancellations),
                total(deposits),
                total(withdrawals),
            )
        )
    assert_same_rows(follow("captured_by_tier", "app_eventos"), expected)
    assert read_state_store_provider(tmp_path) == "RocksDBStateStoreProvider"


def test_app_membership(follow):
    changes = [
        e
        for e in EVENTS
        if e[1] is not None and e[3] in ("afiliacion", "desafiliacion")
    ]
    expected = []
    for customer_id, events in group_rows(changes, lambda event: event[1]):
        states = [
            is_member
            for is_member, _ in groupby(event[3] == "afiliacion" for event in events)
        ]
        first_sign_up = next(
            (event[2].date() for event in events if event[3] == "afiliacion"), None
        )
        expected.append(
            (customer_id, states[-1], events[-1][0], first_sign_up, sum(states))
        )
    assert_same_rows(follow("app_membership", "app_eventos"), expected)


def test_contact_conversions(follow):
    expected = []
    for contact_id, customer_id, contact_ts, group, channel in set(TABLES["piloto"]):
        if group == "tratamiento" and customer_id is not None and contact_ts:
            sign_ups = (
                (event_id, (event_ts - contact_ts) // timedelta(seconds=1))
                for event_id, event_customer_id, event_ts, event_type, _ in EVENTS
                if (event_customer_id, event_type) == (customer_id, "afiliacion")
                and contact_ts <= event_ts <= contact_ts + timedelta(days=30)
            )
            expected.append(
                (contact_id, customer_id, channel, *next(sign_ups, (None, None)))
            )
    assert {0, 30 * 86_400, None} <= {row[-1] for row in expected}
    assert_same_rows(follow("contact_conversions", "piloto", "app_eventos"), expected)


def test_running_stream_applies_late_events_after_each_file(spark, tmp_path):
    def process_event(event_id, day, event_type):
        path = tmp_path / "app_eventos.parquet" / f"{event_id}.parquet"
        event = event_id, 7, datetime(2025, 3, day), event_type
        write_rows(tmp_path / "writing", "app_eventos", [event])
        (tmp_path / "writing").rename(path)
        query.processAllAvailable()
        return live_table.table.read().first()

    (tmp_path / "app_eventos.parquet").mkdir()
    live_table = LIVE_TABLES["app_membership"](
        Feeds(spark, str(tmp_path)), str(tmp_path / "out")
    )
    query = live_table.start(every="100 milliseconds")
    try:
        assert process_event(1, 20, "afiliacion") == (7, True, 1, date(2025, 3, 20), 1)
        assert process_event(2, 1, "afiliacion") == (7, True, 1, date(2025, 3, 1), 1)
        assert process_event(3, 10, "desafiliacion") == (
            7,
            True,
            1,
            date(2025, 3, 1),
            2,
        )
    finally:
        query.stop()


def test_starting_stream_does_not_modify_shared_session_config(
    spark, tmp_path, monkeypatch
):
    for name in LEDGER_NAMES:
        write_rows(tmp_path / f"{name}.parquet" / "0.parquet", name, TABLES[name])
    live_table = LIVE_TABLES["monthly_balances"](
        Feeds(spark, str(tmp_path)), str(tmp_path / "out")
    )
    monkeypatch.setattr(spark.conf, "set", lambda key, _: pytest.fail(f"{key} was set"))
    live_table.catch_up()


def test_feed_schema_is_validated_when_first_file_arrives(spark, tmp_path):
    (tmp_path / "app_eventos.parquet").mkdir()
    feeds = Feeds(spark, str(tmp_path))
    feeds.table("app_eventos")
    write_rows(tmp_path / "app_eventos.parquet" / "day=1" / "0.parquet", "piloto", [])
    with pytest.raises(SourceSchemaError, match="'app_eventos'.*evento_id"):
        feeds.check_arrivals()
    with pytest.raises(SourceSchemaError, match="'app_eventos'.*evento_id"):
        follow_feeds(spark, str(tmp_path), str(tmp_path / "out"), "app_membership")
    assert not (tmp_path / "out").exists()
