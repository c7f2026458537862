"""Test spherical-cap filters and embedding deduplication against all-pairs cosine similarity."""

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import collect_by_id
from tierwise.llm import bundles, embedding_dedup
from tierwise.llm.cap_filters import CapFilters
from tierwise.llm.corpus import read_table
from tierwise.llm.embedding_dedup import embedding_groups
from tierwise.llm.queries import embedding_duplicates
from tierwise.llm.recentring import iter_recentred_views


def collect_duplicate_groups(spark, rows, **settings):
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )
    conflicting_columns_df = embeddings_df.selectExpr(
        "*", "'mine' AS id", "1 AS space", "2 AS n_links", "3 AS vector"
    )
    groups_df = embedding_groups(conflicting_columns_df, **settings)
    assert groups_df.filter("kept != (vec_id = component_id)").isEmpty()
    return collect_by_id(groups_df.drop("kept"))


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_vectors_at_cosine(vectors, cosines, rng):
    """For each unit vector, sample a random unit vector with the given cosine similarity to it."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def test_sample_embeddings_match_brute_force(spark, sample_corpus):
    rows = read_table(spark, sample_corpus, "embeddings").collect()
    groups_df = embedding_duplicates(spark, sample_corpus).drop("kept")
    assert collect_by_id(groups_df) == brute_force.find_cosine_groups(rows)


def test_list_decoding_returns_exactly_the_directions_above_cap_height():
    filters = CapFilters(
        blocks=3, block_width=8, book_words=9, height=0.45, codes=1, seed=1
    )
    vectors = normalize_vectors(np.random.default_rng(0).standard_normal((200, 20)))
    scores = filters.book_scores(vectors, 0)
    codeword_indices = np.indices((9, 9, 9)).reshape(3, -1)
    expected = np.nonzero(
        sum(block[:, indices] for block, indices in zip(scores, codeword_indices))
        >= 0.45
    )
    assert len(expected[0]) > 200
    assert sorted(zip(*filters.decode(vectors, 0))) == sorted(zip(*expected))


@pytest.mark.parametrize("vectors", [1_000, 10**10])
def test_tuned_filters_have_high_recall_and_bounded_postings_at_any_scale(vectors):
    rng = np.random.default_rng(7)
    filters = CapFilters.tuned(vectors, 64, cosine=0.93, recall=0.995, seed=0)
    anchors = normalize_vectors(rng.standard_normal((500, 64)))
    left_postings, right_postings = (
        {
            (code, *hit)
            for code in range(filters.codes)
            for hit in zip(*filters.decode(batch, code))
        }
        for batch in (anchors, random_vectors_at_cosine(anchors, 0.93, rng))
    )
    assert len({row for _, row, _ in left_postings & right_postings}) >= 0.98 * 500
    assert len(left_postings) < 500 * 250


@pytest.mark.parametrize("dimension", [64, 300])
def test_matches_pairs_just_above_threshold_but_not_below(spark, dimension):
    rng = np.random.default_rng(dimension)
    anchors = normalize_vectors(rng.standard_normal((1000, dimension)))
    neighbours = 3 * random_vectors_at_cosine(
        anchors, np.repeat([0.93 + 1e-9, 0.93 - 1e-9], 500), rng
    )
    actual = collect_duplicate_groups(
        spark,
        [(n, v, 0) for n, v in enumerate([*anchors.tolist(), *neighbours.tolist()])],
    )
    assert sum(actual[1000 + i] == (1, i) for i in range(500)) >= 0.98 * 500
    assert all(actual[i] == (0, i) for i in range(500, 1000))


@pytest.mark.parametrize("common_cosine", [0.3, 0.6, 0.75])
def test_anisotropic_embeddings_keep_high_recall_with_few_comparisons(
    spark, monkeypatch, common_cosine
):
    def compare_bundles_spy(items, bundled, pairs, is_linked):
        comparison_counts.append(
            pairs.selectExpr("sum(high.members * low.members)").first()[0]
        )
        return bundles.compare_bundles(items, bundled, pairs, is_linked)

    comparison_counts = []
    rng = np.random.default_rng(5)
    monkeypatch.setattr(embedding_dedup, "compare_bundles", compare_bundles_spy)
    anchors = random_vectors_at_cosine(
        np.full((3000, 64), 1 / 8), np.sqrt(common_cosine), rng
    )
    neighbours = random_vectors_at_cosine(anchors[:500], 0.93 + 1e-9, rng)
    actual = collect_duplicate_groups(
        spark,
        [(n, v, 0) for n, v in enumerate([*anchors.tolist(), *neighbours.tolist()])],
    )
    assert sum(actual[3000 + i] == (1, i) for i in range(500)) >= 0.98 * 500
    assert comparison_counts[0] < 0.03 * 3500**2 / 2


@pytest.mark.parametrize("threshold", [0.5, 0.93, 0.999])
@pytest.mark.parametrize("shift", [0, 0.5, 0.9])
def test_every_similar_pair_meets_both_cosine_bounds_in_some_view(threshold, shift):
    rng = np.random.default_rng(2)
    anchors = normalize_vectors(rng.standard_normal((20_000, 3)))
    vectors = np.concatenate(
        [anchors, random_vectors_at_cosine(anchors, threshold, rng)]
    )
    covered = np.zeros(len(anchors), bool)
    for view in iter_recentred_views(
        np.tile([shift, 0, 0], (len(vectors), 1)), vectors, threshold
    ):
        directions = np.zeros_like(vectors)
        bounds = np.full(len(vectors), np.inf)
        directions[view.rows], bounds[view.rows] = view.directions, view.cosines
        cosines = np.multiply(*np.split(directions, 2)).sum(axis=1)
        covered |= cosines >= np.maximum(*np.split(bounds, 2)) - 1e-9
    assert covered.all()


def test_matches_vectors_aligned_with_large_recentring_offset(spark):
    rng = np.random.default_rng(6)
    axis_cosines = np.concatenate([np.full(3000, 0.84), rng.uniform(0.97, 0.99, 60)])
    vectors = random_vectors_at_cosine(
        np.full((len(axis_cosines), 64), 1 / 8), axis_cosines, rng
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    actual = collect_duplicate_groups(spark, rows)
    expected = brute_force.find_cosine_groups(rows[3000:])
    link_counts = [
        sum(groups[vec_id][0] for vec_id in expected) for groups in (actual, expected)
    ]
    assert link_counts[0] >= 0.98 * link_counts[1] > 1000


def test_links_in_dense_clusters_are_counted_once(spark, monkeypatch):
    monkeypatch.setattr(bundles, "TILE_ITEMS", 50)
    monkeypatch.setattr(bundles, "LOOSE_TILES", 1)
    rng = np.random.default_rng(3)
    centre = np.repeat(normalize_vectors(rng.standard_normal((1, 16))), 300, axis=0)
    clusters = [
        random_vectors_at_cosine(centre, cosine, rng)
        for cosine in (1, 0.999, rng.uniform(0.9, 1, 300))
    ]
    vectors = rng.permutation(
        np.concatenate([*clusters, rng.standard_normal((300, 16))])
    )
    rows = [
        (vec_id, vector, vec_id % 2) for vec_id, vector in enumerate(vectors.tolist())
    ]
    assert collect_duplicate_groups(
        spark, rows, recall=1 - 1e-7
    ) == brute_force.find_cosine_groups(rows)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 2)]
    rows += [
        (23, [1.0, 2.0, 0.0], 1),
        (None, [1.0, 2.0], 1),
        *[(30, [1.0, 2.0], 1)] * 2,
    ]
    rows += [(31, [1e300, 2e300], 1), (32, [1e-300, 2e-300], 1)]
    singletons = {vec_id: (0, vec_id) for vec_id in (*range(12), 20, 21, 22, 23)}
    assert collect_duplicate_groups(spark, rows) == singletons | dict.fromkeys(
        (30, 31, 32), (2, 30)
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_duplicate_groups(spark, []) == {}
