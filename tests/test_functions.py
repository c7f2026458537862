"""Tests for row-level SQL expressions and literals."""

from contextlib import suppress
from datetime import date
from itertools import combinations, product

import pytest

from tests.banks import CATEGORY_TEXTS
from tierwise.functions.literals import double, literal, literal_at
from tierwise.functions.numeric import clip_upper, log_scale, ratio_or_zero
from tierwise.functions.text import contains_word, missing_as_null, parse_snapshot_date
from tierwise.operators.frames import literal_table


def evaluate(spark, *expressions):
    return list(spark.range(1).selectExpr(*expressions).first())


def test_literals_round_trip(spark):
    texts = [text for text in CATEGORY_TEXTS if text is not None]
    values = [
        *texts,
        "${spark.app.name}",
        0.1 + 0.2,
        5e-324,
        -(2**63),
        True,
        date(2024, 2, 29),
    ]
    assert evaluate(spark, *map(literal, values)) == values


def test_literal_table_preserves_values_and_types(spark):
    rows = [(text, 2**63 - 1, 0.1 + 0.2) for text in CATEGORY_TEXTS]
    assert (
        literal_table(spark, rows, "text string, id bigint, amount double").collect()
        == rows
    )


def test_literal_at_returns_null_for_out_of_range_index(spark):
    assert evaluate(
        spark, *(literal_at("ab", index) for index in ("1", "2", "-1"))
    ) == ["b", None, None]


def test_parse_snapshot_date_requires_valid_iso_date_prefix(spark):
    cases = {
        "2024-02-29": date(2024, 2, 29),
        "2024-02-29 23:59:59": date(2024, 2, 29),
        **dict.fromkeys(
            ["2023-02-29", "2024-2-9", " 2024-02-29", "2024", "29/02/2024", ""]
        ),
        **dict.fromkeys(["2024-02-9 ", "+2024-2-29", "0000-01-01", "02024-2-29"]),
    }
    assert evaluate(
        spark, *(parse_snapshot_date(literal(text)) for text in cases)
    ) == list(cases.values())


def test_parse_snapshot_date_matches_python_on_malformed_dates(spark):
    # Generate malformed dates by replacing every pair of characters in a valid one.
    texts = set()
    for positions in combinations(range(11), 2):
        for replacements in product(
            ["", "0", "3", "-", "+", " ", "T", "\t", "x", "٣"], repeat=2
        ):
            chars = dict(enumerate("2024-02-29")) | dict(zip(positions, replacements))
            texts.add("".join(chars.values()))

    def parse_strict(text):
        with suppress(ValueError):
            parsed = date.fromisoformat(text[:10])
            return parsed if parsed.isoformat() == text[:10] else None

    df = literal_table(spark, [(text,) for text in texts], "fecha string")
    actual = df.selectExpr("fecha", parse_snapshot_date("fecha")).collect()
    assert dict(actual) == {text: parse_strict(text) for text in texts}


def test_contains_word_is_case_insensitive_for_ascii_only(spark):
    cases = {
        "Cuenta cOrRiEnTe": True,
        "x\ncorrientes": True,
        "corrıente": False,
        "": False,
    }
    actual = evaluate(
        spark, *(contains_word(literal(text), "CORRIENTE") for text in cases)
    )
    assert actual == list(cases.values())


def test_missing_as_null_replaces_only_exact_placeholders(spark):
    actual = evaluate(
        spark, *(missing_as_null(literal(text)) for text in ("", "N/A", "na", " NA"))
    )
    assert actual == [None, None, "na", " NA"]


def test_log_scale_maps_to_unit_interval(spark):
    cases = {
        (-5, 99): 0,
        (0, 99): 0,
        (9, 99): 0.5,
        (99, 99): 1,
        (1e9, 99): 1,
        (7, 0): 0,
    }
    actual = evaluate(
        spark, *(log_scale(double(value), double(upper)) for value, upper in cases)
    )
    assert actual == pytest.approx(list(cases.values()))


def test_clip_upper_preserves_nulls(spark):
    assert evaluate(spark, *(clip_upper(double(v), "5") for v in (3, 8, None))) == [
        3,
        5,
        None,
    ]


def test_ratio_or_zero_returns_zero_for_zero_denominator(spark):
    assert evaluate(spark, ratio_or_zero("1", "4"), ratio_or_zero("0", "0")) == [
        0.25,
        0,
    ]
