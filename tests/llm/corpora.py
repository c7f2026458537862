"""Small test corpora. All texts, credentials and personal data are synthetic."""

import random

import pyarrow as pa

from tierwise.llm.corpus import read_table

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "row",
        "key",
        "_salt",
        "size",
        "rank",
        "content",
        "digest",
        "lines",
        "places",
        "place",
    ),
    *(
        "n_lines",
        "score",
        "lang_pred",
        "start",
        "end",
        "kind",
        "copies",
        "blob",
        "path",
        "item",
    ),
    *("component_id", "original", "tail", "two words", "dotted.name"),
)

# A null id, duplicate rows and an id with conflicting texts, followed by the expected text per id.
EDGE_CASE_ID_ROWS = [
    (None, "lost"),
    (1, "same"),
    (1, "same"),
    (2, "lesser"),
    (2, "same"),
    (3, None),
]
EDGE_CASE_ID_TEXTS = {1: "same", 2: "same", 3: None}


def documents(spark, rows, *extra_columns):
    """Build a DataFrame of ids, texts, extra string columns and columns with conflicting names."""
    rows = list(rows.items() if isinstance(rows, dict) else rows)
    column_types = {"doc_id": pa.int64()} | dict.fromkeys(
        ("text", *extra_columns), pa.string()
    )
    schema = pa.schema(
        column_types | dict.fromkeys(CONFLICTING_COLUMN_NAMES, pa.string())
    )
    records = [
        dict(zip(column_types, row)) | dict.fromkeys(CONFLICTING_COLUMN_NAMES, "mine")
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(
        3, "doc_id"
    )


def generate_words(
    count, seed, syllables=("ka", "lo", "mi", "ne", "pu", "ra", "so", "ti")
):
    """Generate ``count`` synthetic words from random syllables."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def collect_by_id(df):
    """Collect a dict mapping the first column, which must be unique, to the remaining columns."""
    rows = df.collect()
    values_by_id = {row[0]: tuple(row[1:]) for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id


def read_column_by_id(spark, data_dir, column, table="documents"):
    """Read one column of a table into a dict keyed by ``doc_id``."""
    return dict(read_table(spark, data_dir, table).select("doc_id", column).collect())
