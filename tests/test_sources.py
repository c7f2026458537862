"""Test source loading, shared storage and output formats."""

import sqlite3
from contextlib import closing
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.banks import (
    SPECIAL_CHARS_TEXT,
    make_edge_case_tables,
    write_bank,
    write_rows,
)
from tests.comparing import assert_same_rows, get_file_mtimes, read_report
from tierwise.concurrency import run_concurrently
from tierwise.jobs.campaign_run import eligible_campaign_run
from tierwise.jobs.customer_scoring import tier_summary
from tierwise.jobs.retraining import retrain_on_observed_adoption
from tierwise.jobs.sqlite_import import import_sqlite
from tierwise.operators.frames import literal_table
from tierwise.plans.audits import register_sources
from tierwise.plans.eligibility import eligible_customer_tiers
from tierwise.sources import storage
from tierwise.sources.catalog import MissingSourceError, Sources, SourceSchemaError
from tierwise.sources.schemas import CORE_TABLES, SCHEMAS
from tierwise.sources.sinks import read_csv, write_csv, write_report
from tierwise.sources.sqlite import read_sqlite

# Synthetic strings that CSV writers and readers often corrupt.
EDGE_CASE_TEXTS = [
    SPECIAL_CHARS_TEXT,
    " padded ",
    '"',
    '""',
    '\0"\0',
    "\\",
    'ends in \\"',
    "a\r\nb",
    "a\rb",
    "\n",
    "#no comment",
    "null",
    "text",
    "tab\t",
    "cla\u0301sico 😀",
]


def test_registers_source_views_from_first_existing_directory(
    spark, odd_bank, tmp_path
):
    register_sources(
        spark, str(tmp_path / "absent"), fallback_dirs=[odd_bank, str(tmp_path)]
    )
    counts_df = spark.sql(
        "SELECT " + ", ".join(f"(SELECT count(*) FROM {t})" for t in CORE_TABLES)
    )
    assert list(counts_df.first()) == [
        len(make_edge_case_tables()[table]) for table in CORE_TABLES
    ]


def test_missing_data_directory_raises(spark, tmp_path):
    with pytest.raises(MissingSourceError, match="first.*second"):
        register_sources(spark, str(tmp_path / "first"), [str(tmp_path / "second")])


def test_missing_source_error_includes_table_name(spark, tmp_path):
    write_bank(tmp_path)
    (tmp_path / "bolsillos.parquet").unlink()
    with pytest.raises(MissingSourceError, match="'bolsillos'"):
        register_sources(spark, str(tmp_path))


def test_schema_error_includes_missing_column_name(spark, tmp_path):
    write_bank(tmp_path)
    write_rows(tmp_path / "aho_cte.parquet", "bolsillos", [])
    with pytest.raises(SourceSchemaError, match="'aho_cte'.*producto"):
        register_sources(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("table", "column", "query"),
    [
        ("restricciones", "numero_id", eligible_customer_tiers),
        ("restricciones", "hasta", eligible_campaign_run),
        ("app_eventos", "tipo", retrain_on_observed_adoption),
        ("fiducuenta", "saldo", tier_summary),
    ],
)
def test_missing_column_fails_before_any_write(spark, tmp_path, table, column, query):
    bank = write_bank(tmp_path, **make_edge_case_tables())
    path = tmp_path / f"{table}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with pytest.raises(SourceSchemaError, match=f"'{table}'.*{column}"):
        query(spark, bank)
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_csv_round_trip_preserves_strings_ids_and_amounts(spark, tmp_path):
    rows = [
        (text, 2**63 - 1 - i, 1e22 / 3**i) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    df = literal_table(
        spark, [*rows, (None, None, None)], "text string, id bigint, amount double"
    )
    for _ in range(2):
        write_csv(df.repartition(3), str(tmp_path / "out"))
    actual = read_csv(spark, str(tmp_path / "out"), dict(df.dtypes)).collect()
    assert sorted(actual, key=repr) == sorted(df.collect(), key=repr)


def test_report_is_single_sorted_standard_csv_file(spark, tmp_path):
    df = literal_table(spark, enumerate(EDGE_CASE_TEXTS), "place int, text string")
    write_report(df.repartition(3), str(tmp_path / "out"), "place")
    assert [row["text"] for row in read_report(tmp_path / "out")] == EDGE_CASE_TEXTS


def test_csv_without_success_marker_is_rejected(spark, tmp_path):
    write_csv(spark.range(3), str(tmp_path / "out"))
    (tmp_path / "out" / "_SUCCESS").unlink()
    with pytest.raises(MissingSourceError, match="No finished output"):
        read_csv(spark, str(tmp_path / "out"), {"id": "bigint"})


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = storage.materialize(spark.range(3))
    with storage.scratch_scope(spark):
        (inner_df,) = run_concurrently(
            spark, [lambda: storage.materialize(spark.range(3))]
        )
        assert spark.conf.get("spark.checkpoint.dir") in inner_df.inputFiles()[0]
    assert not storage.exists(spark, inner_df.inputFiles()[0])
    assert outer_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_root(SimpleNamespace(conf={}, sparkContext=context))


def write_sqlite(path: Path, columns: str, rows: list[tuple]) -> Path:
    num_columns = columns.count(",") + 1
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute(f'CREATE TABLE "some table" ({columns})')
        insert_sql = f'INSERT INTO "some table" VALUES ({", ".join("?" * num_columns)})'
        connection.executemany(insert_sql, (row[:num_columns] for row in rows))
    return path


def test_sqlite_import_matches_parquet_sources(spark, odd_bank, tmp_path):
    for table in CORE_TABLES:
        write_sqlite(
            tmp_path / f"bank_{table}.db",
            ", ".join(SCHEMAS[table]),
            make_edge_case_tables()[table],
        )
    import_sqlite(spark, str(tmp_path), str(tmp_path / "tables"))
    for table in CORE_TABLES:
        imported = Sources(spark, str(tmp_path / "tables")).table(table).collect()
        assert sorted(imported, key=repr) == sorted(
            Sources(spark, odd_bank).table(table).collect(), key=repr
        )


def test_partitioned_sqlite_read_covers_full_rowid_range_and_casts_values(
    spark, tmp_path
):
    rows = [(-(2**63), 1), (-1, "2.5"), (0, None), (2**63 - 1, 4.0)]
    path = write_sqlite(
        tmp_path / "a.db", "numero_id INTEGER PRIMARY KEY, estimador_ingreso", rows
    )
    result_df = read_sqlite(
        spark, [path], SCHEMAS["estimador_ing"], bytes_per_task=2048
    )
    assert result_df.rdd.getNumPartitions() > 1
    expected = [(-(2**63), 1.0, 0), (-1, 2.5, 0), (0, None, 0), (2**63 - 1, 4.0, 0)]
    assert_same_rows(result_df.collect(), expected)


def test_invalid_sqlite_numbers_are_nulled_and_counted(spark, tmp_path):
    valid_cases = {
        ("-9223372036854775807", "1e3"): (1 - 2**63, 1000.0),
        (7.0, "-.5"): (7, -0.5),
    }
    invalid_rows = [
        ("N/A", ""),
        ("12abc", "12,5"),
        ("9223372036854775808", "1e999"),
        (1.5, "NaN"),
    ]
    invalid_rows += [(" 7", "7d"), (2.0**60, b"\xff"), ("7\n", "0x1F")]
    for table in CORE_TABLES:
        write_sqlite(tmp_path / f"{table}.db", ", ".join(SCHEMAS[table]), [])
    for part, rows in enumerate([list(valid_cases), invalid_rows, [(None, None)]]):
        write_sqlite(
            tmp_path / f"{part}_estimador_ing.db", "numero_id, estimador_ingreso", rows
        )
    source_mtimes = get_file_mtimes(tmp_path)
    output_dir = tmp_path / "tables"

    for _ in range(2):
        totals_df = import_sqlite(spark, str(tmp_path), str(output_dir))
    imported = Sources(spark, str(output_dir)).table("estimador_ing").collect()
    assert_same_rows(imported, [*valid_cases.values(), *[(None, None)] * 8])
    assert totals_df.filter("numero_id IS NULL").collect() == [
        ("estimador_ing", None, 8, 14, 0.0, 0)
    ]
    report = dict(
        row.values() for row in read_report(output_dir / "valores_rechazados")
    )
    assert report == dict.fromkeys(CORE_TABLES, "0") | {"estimador_ing": "14"}
    assert source_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_invalid_sqlite_input_is_rejected_before_any_write(spark, tmp_path):
    write_sqlite(tmp_path / "clientes.db", ", ".join(SCHEMAS["clientes"]), [])
    with pytest.raises(MissingSourceError, match="estimador_ing"):
        import_sqlite(spark, str(tmp_path), str(tmp_path / "tables"))
    write_sqlite(tmp_path / "estimador_ing.db", "numero_id", [])
    with pytest.raises(SourceSchemaError, match="estimador_ingreso"):
        import_sqlite(spark, str(tmp_path), str(tmp_path / "tables"))
    assert not (tmp_path / "tables").exists()
