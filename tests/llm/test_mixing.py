"""Test source mixing by hash thresholds against a full sort of each source."""

import random
from collections import Counter, defaultdict

import pytest

from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, documents, read_column_by_id
from tierwise.llm.mixing import cyclic_weights, mix_documents, named_weights, plan_mix
from tierwise.llm.queries import source_mix

SOURCES = ["", "Z", "a", "hot", "é", "\uff5e", "😀", None]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    sources = SOURCES + ["hot"] * 5
    generated = [
        (doc_id, "w\x0b" * rng.randint(0, 40), rng.choice(sources))
        for doc_id in range(3000)
    ]
    return [
        *generated,
        (-1, None, "a"),
        (-2, "no\u00a0break", None),
        (-3, "w " * 200_000, "hot"),
    ]


def assert_plan_meets_targets(plan, texts, sources):
    """Check the plan's document sizes, source sizes, source targets and sampled word counts."""
    assert plan.keys() == texts.keys()
    rows_by_source = defaultdict(list)
    for doc_id, (size, *_, sampled_words) in plan.items():
        assert size == len(brute_force.WORD_PATTERN.findall(texts[doc_id] or ""))
        assert sampled_words in (0, size, 2 * size)
        rows_by_source[sources[doc_id]].append(plan[doc_id])
    sorted_sources = sorted(rows_by_source, key=lambda source: (source is None, source))
    sizes = {
        source: sum(row[0] for row in rows_by_source[source])
        for source in sorted_sources
    }
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    for source, target in brute_force.compute_source_targets(
        sizes, weights, 1.5, 2
    ).items():
        ((source_size, planned_target),) = {row[1:3] for row in rows_by_source[source]}
        assert (source_size, planned_target) == (sizes[source], pytest.approx(target))
        deviation = abs(sum(row[3] for row in rows_by_source[source]) - target)
        assert deviation <= (max(row[0] for row in rows_by_source[source]) + 1) / 2


def test_plan_meets_targets_on_sample_corpus(spark, sample_corpus, sample_texts):
    plan = collect_by_id(source_mix(spark, sample_corpus))
    assert_plan_meets_targets(
        plan, sample_texts, read_column_by_id(spark, sample_corpus, "source")
    )


def test_bucket_refinement_matches_full_sort(spark, rows):
    def collect_plan(docs, bucket_bits):
        plan_df = plan_mix(
            docs, cyclic_weights(3, 1, 2), [1.5], bucket_bits=bucket_bits
        )
        return collect_by_id(
            plan_df.selectExpr(
                "doc_id", "size", "source_size", "target", "size * copies"
            )
        )

    refined_plan = collect_plan(documents(spark, rows, "source"), bucket_bits=4)
    assert_plan_meets_targets(
        refined_plan, {r[0]: r[1] for r in rows}, {r[0]: r[2] for r in rows}
    )
    # Using all hash bits puts each document in its own bucket.
    assert refined_plan == collect_plan(
        documents(spark, rows[::-1], "source").repartition(5), bucket_bits=60
    )


def test_smaller_mixes_are_subsets_of_larger_mixes(spark, rows):
    weights = named_weights({"hot": 5, "a": 0}, others=1)
    budgets = [0, 0.01, 0.02, 1.1, 9]
    plan_df = plan_mix(documents(spark, rows, "source"), weights, budgets, max_passes=3)
    copies = defaultdict(list)
    for row in plan_df.orderBy("budget").collect():
        copies[row.doc_id].append(row.copies)
    for doc_id, text, source in rows:
        assert copies[doc_id] == sorted(copies[doc_id]) and copies[doc_id][0] == 0
        assert copies[doc_id][-1] == (3 if text and source != "a" else 0)


def test_mix_preserves_columns_and_handles_null_and_duplicate_ids(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c d", "x"),
        (2, "e f", "y"),
        (3, None, "x"),
    ]
    docs = documents(spark, rows, "source")
    mixed_df = mix_documents(docs, named_weights({"x": 1}), budget=1)
    assert Counter(mixed_df.collect()) == {docs.filter("doc_id = 1").first(): 2}


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_handles_empty_input(spark, rows):
    plan_df = plan_mix(documents(spark, rows, "source"), cyclic_weights(1))
    assert plan_df.collect() == [(1, 1.0, 0, 0, 0.0, 0)] * len(rows)
