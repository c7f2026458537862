"""Small bank datasets for tests. All customers, amounts and malformed strings are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tierwise.rules import Rules, TrainingRules
from tierwise.sources.schemas import LEDGERS, SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

LAUNCH = datetime(2025, 2, 1)

# With a minimum leaf size of 80 rows, a forest trained on 200 customers would have no splits.
SMALL_BANK_TEST_RULES = Rules(
    training=TrainingRules(trees=10, min_leaf_rows=5, top_customers=25)
)

SPECIAL_CHARS_TEXT = 'nota: "revisión", C:\\carpeta\\\nsegunda línea; it\'s ${home}'
CATEGORY_TEXTS = [
    None,
    "",
    "NA",
    "N/A",
    "None",
    " clásico",
    "Ñu",
    "\uff5e",
    "😀",
    SPECIAL_CHARS_TEXT,
]
EDGE_CASE_DATES = [
    None,
    "",
    "2024",
    "2024-1-5",
    " 2024-03-31",
    "31/01/2024",
    "2024-02-30",
    "2024-13-01",
    "0000-01-01",
    "1970-01-01",
    "2024-06-30 23:59:59",
    "2024-09-30T08:00",
    "2025-02-28",
]
PRODUCTS = [
    "Cuenta de Ahorros",
    "CORRIENTE",
    "ahorro y corriente",
    "CDT Virtual",
    "cdt",
    "",
    None,
]
# A dotless i uppercases to an ASCII I, but must still not match.
PRODUCTS += ["corrıente", "vırtual"]


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file, padding short rows with nulls."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in SCHEMAS[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_bank(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all ten tables; omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def make_customer(numero_id, income=0.0, assets=0.0, segment="clásico"):
    """Build a customer master record with no expenses or liabilities."""
    return numero_id, "25-34", "F", segment, "propia", income, 0.0, assets, 0.0, assets


def make_edge_case_tables(seed: int = 5) -> dict[str, list[tuple]]:
    """Generate skewed rows for all tables.

    One customer accounts for about a third of each ledger and of the app events.
    """
    rng = random.Random(seed)
    ids = [-(2**63), 2**63 - 1, 2**53, 2**53 + 1, 0]
    ids += [rng.randint(-(2**63), 2**63 - 1) for _ in range(198)]
    orphan_ids = [None, 11, 12]

    def sample_amount(median):
        if rng.random() < 0.15:
            return rng.choice([None, 0.0, -0.0, -250.0, 1000.0])
        return round(median * rng.lognormvariate(0, 1.2), 2)

    def sample_id(customer_ids):
        return ids[0] if rng.random() < 1 / 3 else rng.choice(customer_ids + orphan_ids)

    def sample_category(*valid_values):
        return rng.choice(CATEGORY_TEXTS if rng.random() < 0.2 else valid_values)

    def make_customer_row(numero_id):
        age_band = sample_category("00-17", "25-34", "35-49")
        segment = sample_category("clásico", "selecto")
        categories = (
            age_band,
            sample_category("F", "M"),
            segment,
            sample_category("propia", "arriendo"),
        )
        return numero_id, *categories, *map(sample_amount, (5e6, 2e6, 9e7, 3e7, 6e7))

    def make_snapshot_row(customer_ids):
        day = date(2024, 1, 1) + timedelta(
            days=rng.choice([30, 273, 365, rng.randrange(397)])
        )
        fecha = rng.choice(EDGE_CASE_DATES) if rng.random() < 0.12 else day.isoformat()
        return sample_id(customer_ids), fecha, sample_amount(3e6), rng.choice(PRODUCTS)

    def sample_timestamp():
        day = LAUNCH + timedelta(days=10 * rng.randrange(12))
        jitter = timedelta(microseconds=rng.choice([0, 0, 1, 999_999]))
        return None if rng.random() < 0.05 else day + jitter

    def sample_boundary_date():
        return rng.choice([None, date(2024, 5, 1), date(2025, 1, 31), date(2025, 2, 1)])

    event_types = [
        "afiliacion",
        "desafiliacion",
        "aporte",
        "aporte",
        "retiro",
        "AFILIACION",
        None,
    ]
    groups = ["tratamiento", "tratamiento", "control", "Control", None]
    tables = {
        "clientes": [
            make_customer_row(numero_id)
            for numero_id in ids + ids[:30] + [ids[0]] * 10 + [None, None]
        ],
        "estimador_ing": [(sample_id(ids), sample_amount(4e6)) for _ in range(300)],
        "app_eventos": [
            (
                event_id,
                sample_id(ids[:120]),
                sample_timestamp(),
                rng.choice(event_types),
                sample_amount(5e5),
            )
            for event_id in range(900)
        ],
        "piloto": [
            (
                contact_id,
                sample_id(ids),
                sample_timestamp(),
                rng.choice(groups),
                rng.choice(["sms", None]),
            )
            for contact_id in range(400)
        ],
        "restricciones": [
            (
                sample_id(ids),
                "embargo",
                sample_boundary_date(),
                sample_boundary_date(),
                None,
            )
            for _ in range(40)
        ],
    }
    for ledger, customer_count in zip(LEDGERS, (170, 60, 50, 40, 6)):
        customer_ids = rng.sample(ids, customer_count)
        tables[ledger.table] = [
            make_snapshot_row(customer_ids) for _ in range(8 * customer_count)
        ]
    # Sign-ups exactly at and just after the end of a conversion window that spans a DST change.
    for offset in (0, 1):
        contacted_at = datetime(2025, 3, 1)
        orphan_id = 20 + offset
        signed_up_at = contacted_at + timedelta(days=30, microseconds=offset)
        tables["piloto"].append(
            (1000 + offset, orphan_id, contacted_at, "tratamiento", "sms")
        )
        tables["app_eventos"].append(
            (1000 + offset, orphan_id, signed_up_at, "afiliacion", None)
        )
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
    return tables
