"""Test the Jaccard similarity join and its helpers against brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ID_ROWS,
    collect_by_id,
    documents,
    generate_words,
)
from tierwise.llm import bundles, jaccard_join, shingle_index
from tierwise.llm.components import connected_components
from tierwise.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from tierwise.llm.overlap_join import (
    choose_size_boundary,
    with_posting_stats,
    find_overlapping_pairs,
)
from tierwise.llm.queries import near_duplicates
from tierwise.operators.frames import literal_table


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_words(
            rng.randint(0, 1), rng.random()
        )
    return words


def assign_random_ids(word_lists, rng):
    ids = rng.sample(range(-(10**12), 10**12), len(word_lists))
    return dict(zip(ids, map(" ".join, word_lists)))


@pytest.mark.parametrize("per_hop", [100, 2], ids=["one hop", "two hops"])
def test_sample_corpus_matches_brute_force(
    spark, sample_corpus, sample_texts, monkeypatch, per_hop
):
    monkeypatch.setattr(shingle_index, "MAX_BUCKETS_PER_HOP", per_hop)
    assert collect_by_id(
        near_duplicates(spark, sample_corpus)
    ) == brute_force.find_jaccard_groups(sample_texts)


def test_index_uses_three_shuffles_and_never_shuffles_text(spark, capsys):
    index = shingle_index.ShingleIndex(
        literal_table(spark, [(1, "a")], "doc_id long, text string"), 5
    )
    selected_df = index.documents.selectExpr("id", "size", "1L AS copies")
    index.joinable_sets(selected_df, Fraction(3, 4), 2).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert len(shuffle_inputs) == 3 and not any(
        "text" in columns for columns in shuffle_inputs
    )


def test_short_blank_long_and_borderline_texts(spark):
    long_doc_words = generate_words(120_000, 1)
    texts = [
        None,
        "",
        " \n",
        "",
        "One two",
        "one\x0bTWO ",
        "two one",
        "É",
        "é",
        "a\u00a0b",
        "a b",
    ]
    texts += ["x " * 5, "x " * 50, "x " * 4]
    texts += [
        " ".join(long_doc_words),
        " ".join(long_doc_words[:95_000] + generate_words(5000, 2)),
    ]
    # A Jaccard similarity of 3/4 meets the threshold; 74/100 does not.
    texts += [
        " ".join(generate_words(count, seed))
        for count, seed in ((7, 3), (8, 3), (78, 4), (104, 4))
    ]
    actual = collect_by_id(near_duplicate_groups(documents(spark, enumerate(texts))))
    assert actual == brute_force.find_jaccard_groups(dict(enumerate(texts)))
    assert [actual[doc_id] for doc_id in (3, 17, 19)] == [(0, 3), (4, 16), (100, 19)]


@pytest.mark.parametrize("count_links", [False, True])
def test_finds_all_links_in_dense_clusters_near_threshold(
    spark, monkeypatch, count_links
):
    monkeypatch.setattr(bundles, "TILE_ITEMS", 24)
    monkeypatch.setattr(bundles, "LOOSE_TILES", 1)
    rng = random.Random(5)
    footer = generate_words(30, 1)
    original = generate_words(90, 2)
    texts = [original] * 150 + [
        apply_random_edits(original, rng.randint(0, 6), rng) for _ in range(250)
    ]
    texts += [
        apply_random_edits(
            original[:75] + generate_words(15, 3), rng.randint(1, 3), rng
        )
        for _ in range(100)
    ]
    texts += [
        apply_random_edits(generate_words(90, 4), rng.randint(1, 3), rng)
        for _ in range(100)
    ]
    texts += [
        generate_words(rng.randint(0, 12), rng.random()) + footer for _ in range(150)
    ]
    texts += [generate_words(400, 5)[start : start + 60] for start in range(0, 300, 6)]
    texts = assign_random_ids(texts, rng)
    groups_df = near_duplicate_groups(documents(spark, texts), count_links=count_links)
    assert collect_by_id(groups_df) == brute_force.find_jaccard_groups(
        texts, count_links=count_links
    )


def test_shared_template_produces_no_candidate_pairs(spark, monkeypatch):
    def compare_bundles_spy(items, bundled, pairs, is_linked):
        candidate_counts.append(
            pairs.count() + bundled.filter("NOT bundle.tight").count()
        )
        return bundles.compare_bundles(items, bundled, pairs, is_linked)

    candidate_counts = []
    monkeypatch.setattr(jaccard_join, "compare_bundles", compare_bundles_spy)
    texts = {
        doc_id: " ".join(
            [*generate_words(84, -1), str(doc_id), *generate_words(19, doc_id)]
        )
        for doc_id in range(2, 900)
    }
    groups_df = near_duplicate_groups(documents(spark, texts))
    assert collect_by_id(groups_df) == {
        doc_id: (100, doc_id) for doc_id in texts
    } and candidate_counts == [0]


@pytest.mark.parametrize(
    ("width", "threshold", "subset_size"), [(1, "0.75", 3), (2, "0.5", 2), (3, "1", 2)]
)
def test_custom_settings_match_brute_force_on_small_vocabulary(
    spark, width, threshold, subset_size
):
    rng = random.Random(width)
    texts = [rng.choices("abcdefghijklmnop", k=rng.randint(0, 9)) for _ in range(400)]
    texts = assign_random_ids(texts, rng)
    groups_df = near_duplicate_groups(
        documents(spark, texts), width, float(threshold), subset_size
    )
    assert collect_by_id(groups_df) == brute_force.find_jaccard_groups(
        texts, width, Fraction(threshold)
    )


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    deduplicated_df = drop_near_duplicates(documents(spark, EDGE_CASE_ID_ROWS))
    assert collect_by_id(deduplicated_df) == collect_by_id(
        documents(spark, {1: "same", 3: None})
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def make_postings_df(spark, sets):
    rows = [(set_id, token) for set_id, tokens in enumerate(sets) for token in tokens]
    return literal_table(spark, rows, "holder long, token long")


@pytest.mark.parametrize("boundary", [0, 5, 99])
def test_overlapping_pairs_are_independent_of_size_boundary(spark, boundary):
    rng = random.Random(1)
    sets = [set(rng.sample(range(150), rng.randint(1, 12))) for _ in range(120)]
    expected = [
        (b, a) for a, b in combinations(range(120), 2) if len(sets[a] & sets[b]) >= 2
    ]
    pairs_df = find_overlapping_pairs(make_postings_df(spark, sets), 2, boundary)
    assert sorted(pairs_df.collect()) == sorted(expected)


def test_boundary_separates_small_sets_with_frequent_tokens_from_large_sets_with_rare_tokens(
    spark,
):
    small_sets = [{0, 1000 + i, 2000 + i, 3000 + i} for i in range(100)] * 2
    large_sets = [set(range(start, start + 100)) for start in (100, 200, 300)] * 2
    assert (
        choose_size_boundary(
            with_posting_stats(make_postings_df(spark, small_sets + large_sets), 2), 2
        )
        == 4
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((5000, leaf) for leaf in range(4000, 6000))]
    edges += [(rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(250)]
    roots = brute_force.find_component_ids(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        literal_table(spark, edges, "id long, other long")
    )
    assert collect_by_id(components_df) == {
        node: (root,) for node, root in roots.items() if node != root
    }
