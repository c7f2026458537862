"""Test PII detection and redaction. All addresses and numbers here are synthetic."""

import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, documents
from tierwise.llm.boosting import (
    find_best_threshold,
    fit_boosted_trees,
    fit_platt_scaling,
    sigmoid,
)
from tierwise.llm.pii import find_personal_data, fit_span_model, redact
from tierwise.llm.pii_candidates import KINDS, find_candidate_spans
from tierwise.llm.pii_examples import generate_synthetic_examples
from tierwise.llm.queries import personal_data
from tierwise.operators.frames import literal_table


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def collect_spans(spans_df):
    return set(map(tuple, spans_df.select("doc_id", "kind", "start", "end").collect()))


def test_matches_brute_force_on_sample_corpus(spark, sample_corpus, sample_texts):
    results = collect_by_id(personal_data(spark, sample_corpus))
    assert results.keys() == sample_texts.keys()
    for doc_id, (*report, selected) in results.items():
        spans = brute_force.find_validated_pii(sample_texts[doc_id])
        counts = [sum(span[0] == kind for span in spans) for kind in KINDS]
        assert report == [
            *counts,
            brute_force.sha256_hex(brute_force.format_spans(spans)),
        ]
        assert {brute_force.format_spans([span]) for span in spans} <= set(
            selected.split(",")
        )


def test_validated_spans_match_reference_patterns(spark, model):
    rng = random.Random(1)
    fragments = [
        *"a@@..-+ +()_%\né😀0",
        "a@b.c",
        "255",
        "256",
        "0001",
        "1.2.",
        "+49 30",
        "4111 1111 ",
    ]
    texts = [
        "".join(rng.choices([*fragments, "1111"], k=rng.randint(0, 40)))
        for _ in range(1500)
    ]
    texts += [None, "4111 1111 1111 1111", "4111-1111-1111-1111 1"]
    texts += ["a@b.c_d@e.f", "9" * 30 + ".1.1.1"]
    spans_df = find_personal_data(documents(spark, enumerate(texts)), model).filter(
        "certain"
    )
    assert collect_spans(spans_df) == {
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in brute_force.find_validated_pii(text or "")
    }


def test_long_repetitive_text_avoids_quadratic_time_and_stack_overflow(spark, model):
    prefixes = [
        "a" * 500_000,
        "7" * 500_000,
        "7 " * 200_000,
        "+7" + "(" * 300_000,
        "f:" * 100_000,
    ]
    texts = [f"{prefix} x me@example.org" for prefix in prefixes] + [
        "me@" + "a." * 100_000 + "org"
    ]
    spans_df = find_personal_data(documents(spark, enumerate(texts)), model).filter(
        "certain"
    )
    assert collect_by_id(spans_df.select("doc_id", "end")) == {
        n: (len(t),) for n, t in enumerate(texts)
    }


def test_model_has_high_precision_and_recall_on_held_out_examples(spark, model):
    held_out_df = generate_synthetic_examples(spark, 2000, seed=99)
    expected = collect_spans(held_out_df.selectExpr("doc_id", "inline(spans)"))
    spans_df = find_personal_data(held_out_df, model)
    selected = collect_spans(spans_df)
    validated = collect_spans(spans_df.filter("certain"))
    assert (
        len(selected & expected) > 0.97 * len(expected) > 2 * len(validated & expected)
    )
    assert len((selected - validated) & expected) > 0.97 * len(selected - validated)


def test_context_disambiguates_pii_from_similar_text(spark, model):
    expected_redactions = {
        "Please call 4155550134 tonight.": "Please call [PHONE] tonight.",
        "Write to jane [at] example [dot] org!": "Write to [EMAIL]!",
        "My card 4111 1111 1111 1112 has a typo": "My card [CARD] has a typo",
        "\ufeff😀 2001:db8::8a2e:370, 192.0.2.1\ufeff": "\ufeff😀 [IP], [IP]\ufeff",
    }
    non_pii_texts = [
        "Your order 4155550134 has shipped.",
        "From 1914-1918, and again on 2024-01-31 at 12:30:45.",
        "It has 12 345 678 people and uses react@18.",
        "commit be8a8e7152a5c568b612dc7f4042dd9566113270 is in",
        None,
    ]
    docs = documents(spark, enumerate([*expected_redactions, *non_pii_texts]))
    redacted_df = redact(docs, find_personal_data(docs, model))
    assert collect_by_id(redacted_df) == collect_by_id(
        documents(spark, enumerate([*expected_redactions.values(), *non_pii_texts]))
    )


def test_overlapping_spans_merge_into_one_placeholder(spark):
    spans = [(1, "ip", 1, 4), (1, "card", 2, 6), (1, "card", 3, 5), (1, "phone", 6, 7)]
    spans = literal_table(
        spark, spans, "doc_id long, kind string, start long, end long"
    )
    assert (
        redact(documents(spark, {1: "abcdefgh"}), spans).first().text == "a[IP][PHONE]h"
    )


def test_handles_null_ids_duplicate_ids_and_empty_input(spark, model):
    rows = [(None, "a@b.co"), (1, "a@b.co"), (1, "a@b.co"), (2, "a@b.co"), (2, "z")]
    assert find_personal_data(documents(spark, rows), model).select(
        "doc_id"
    ).collect() == [(1,)]
    assert find_personal_data(documents(spark, []), model).isEmpty()
    empty_model = fit_span_model(generate_synthetic_examples(spark, 0))
    docs = documents(spark, {1: "a@b.co or 030 1234567"})
    assert collect_spans(find_personal_data(docs, empty_model)) == {(1, "email", 0, 6)}


def test_candidate_detection_uses_no_python_udfs(spark, capsys):
    find_candidate_spans(generate_synthetic_examples(spark, 3)).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan


def test_boosted_trees_learn_interaction_and_match_sql_scores(spark):
    features = np.random.default_rng(0).integers(0, 10, (600, 2))
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 6)
    trees = fit_boosted_trees(features, labels, trees=5, depth=2)
    margins = sum(tree.values(features) for tree in trees)
    assert ((margins > 0) == labels).all()
    features_df = literal_table(spark, features.tolist(), "a int, b int")
    margins_df = features_df.selectExpr(
        " + ".join(tree.sql(["a", "b"]) for tree in trees)
    )
    assert [margin for (margin,) in margins_df.collect()] == pytest.approx(margins)


def test_calibration_recovers_true_log_odds_and_threshold_respects_recall_weight():
    rng = np.random.default_rng(1)
    margins = rng.normal(0, 4, 20_000)
    labels = rng.random(20_000) < sigmoid(0.5 * margins - 1)
    assert fit_platt_scaling(margins, labels) == pytest.approx((0.5, -1), abs=0.06)
    scores = np.array([0.1, 0.3, 0.5, 0.6, 0.7, 0.9])
    is_positive = np.array([0, 1, 0, 0, 0, 1])
    assert [
        find_best_threshold(scores, is_positive, weight) for weight in (1, 2)
    ] == pytest.approx([0.8, 0.2])
