"""Test the lattice against brute-force segmentation, and language ID by held-out accuracy."""

import math
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_words,
    read_column_by_id,
)
from tierwise.llm.corpus import resolve_vocabulary_path
from tierwise.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tierwise.llm.lattice import Lattice, Vocabulary
from tierwise.llm.queries import (
    LANGUAGE_VOCABULARY,
    document_languages,
    train_language_model,
)

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ne"),
    "bb": ("sch", "ung", "tz", "ö"),
    "cc": ("да", "не", "ты", "мы"),
    "dd": ("山", "水", "人", "天"),
}


def generate_text(lang, num_words, seed=0):
    return " ".join(generate_words(num_words, seed, SYLLABLES[lang]))


@pytest.fixture(scope="module")
def labelled():
    return [
        (n, generate_text(lang, 40, n), lang)
        for n, lang in enumerate([*SYLLABLES] * 12)
    ]


@pytest.fixture(scope="module")
def model(spark, labelled):
    edge_cases = [
        (None, generate_text("aa", 5), "aa"),
        (90, None, "ee"),
        (91, "unlabelled", None),
        labelled[0],
    ]
    docs = documents(spark, labelled + edge_cases, "lang")
    return fit_language_model(docs, resolve_vocabulary_path(LANGUAGE_VOCABULARY))


def test_lattice_sums_over_all_segmentations():
    vocabulary = Vocabulary(
        Path(resolve_vocabulary_path(LANGUAGE_VOCABULARY)).read_bytes()
    )
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(vocabulary.pieces)}
    probabilities = np.random.default_rng(0).uniform(0.001, 0.2, (len(piece_ids), 2))

    def iter_segmentations(suffix):
        if not suffix:
            yield []
        for end in range(1, len(suffix) + 1):
            if suffix[:end] in piece_ids:
                yield from (
                    [piece_ids[suffix[:end]], *tail]
                    for tail in iter_segmentations(suffix[end:])
                )

    words = ["a", "nation", "größer", "山水", "\x01" * 28 + "there"]
    occurrences = np.arange(1, 6)
    likelihoods = []
    expected_counts = np.zeros(len(piece_ids))
    for word, count in zip(words, occurrences):
        paths = list(iter_segmentations(f" {word}".encode()))
        path_probs = np.array([probabilities[path].prod(axis=0) for path in paths])
        likelihoods.append(path_probs.sum(axis=0))
        for path, path_prob in zip(paths, path_probs[:, 0]):
            np.add.at(expected_counts, path, count * path_prob / path_probs[:, 0].sum())

    lattice = Lattice(vocabulary, pa.array(words))
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_counts(
        np.log(probabilities[:, 0]), occurrences
    ) == pytest.approx(expected_counts)


def test_held_out_accuracy_on_sample_corpus(spark, sample_corpus):
    labels = read_column_by_id(spark, sample_corpus, "lang")
    predictions = collect_by_id(document_languages(spark, sample_corpus))
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        predictions.keys() == labels.keys()
        and {doc_id for doc_id in predictions if predictions[doc_id][0]} == held_out
    )
    assert sum(
        predictions[doc_id][1] == labels[doc_id] for doc_id in held_out
    ) >= 0.99 * len(held_out)
    assert all(0 <= score <= 1 for *_, score in predictions.values())


def test_held_out_labels_do_not_leak_into_training(spark, labelled):
    relabelled = [
        (doc_id, text, "zz" if zlib.crc32(str(doc_id).encode()) % 4 == 2 else lang)
        for doc_id, text, lang in labelled
    ]
    baseline, retrained = (
        train_language_model(documents(spark, rows, "lang"))
        for rows in (labelled, relabelled)
    )
    assert baseline.languages == retrained.languages
    assert np.allclose(baseline.probabilities, retrained.probabilities)


def test_scores_full_text_of_any_script_and_length(spark, model):
    expected = {generate_text(lang, 6, 99).upper(): lang for lang in SYLLABLES}
    expected[generate_text("aa", 5000) + " " + generate_text("bb", 600_000)] = "bb"
    expected[generate_text("cc", 40) + " " + generate_text("aa", 60)] = "aa"
    expected[generate_text("dd", 50_000).replace(" ", "")] = "dd"
    expected |= dict.fromkeys([None, "", " 12 + 3 = 15 😀 ", "\u0301"], "und")
    predictions_df = identify_languages(
        documents(spark, enumerate(expected)), model
    ).orderBy("doc_id")
    for row, lang in zip(
        predictions_df.drop("text").collect(), expected.values(), strict=True
    ):
        assert row.lang_pred == lang and math.isclose(
            row.score, lang != "und", abs_tol=1e-3
        )


def test_filter_returns_passing_rows_unchanged(spark, model):
    valid_rows = [
        (None, generate_text("aa", 9)),
        (1, generate_text("cc", 9)),
        (1, generate_text("cc", 9)),
    ]
    filtered_df = filter_by_language_score(
        documents(spark, [*valid_rows, (2, None), (3, "404")]), model
    )
    assert sorted(filtered_df.collect(), key=repr) == sorted(
        documents(spark, valid_rows).collect(), key=repr
    )


def test_tie_predicts_more_frequent_language_and_is_filtered_out(spark):
    docs = documents(
        spark, [(1, "same", "aa"), (2, "same", "bb"), (3, "same", "bb")], "lang"
    )
    tied_model = fit_language_model(docs, resolve_vocabulary_path(LANGUAGE_VOCABULARY))
    assert identify_languages(docs, tied_model).select(
        "lang_pred", "score"
    ).first() == ("bb", 0.5)
    assert filter_by_language_score(docs, tied_model).isEmpty()


def test_handles_empty_input(spark, model):
    assert identify_languages(documents(spark, []), model).isEmpty()
    empty_model = train_language_model(documents(spark, [], "lang"))
    assert (
        identify_languages(documents(spark, {1: "words"}), empty_model)
        .first()
        .lang_pred
        == "und"
    )
