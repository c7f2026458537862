"""Language identification with a unigram model per language over one public vocabulary.

All languages share the same subword pieces but have their own piece probabilities, fitted by
expectation maximisation (EM). A text is scored under each language by summing over all its
segmentations (``lattice``), so no language is penalised by another's tokenization.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm.lattice import Lattice, Vocabulary
from tierwise.llm.words import SLICE_BYTES, letter_words, text_slices
from tierwise.llm.workers import prepare_workers
from tierwise.operators.frames import aggregate, literal_table
from tierwise.sources.storage import materialize, scratch_scope

UNDETERMINED = "und"
# Fraction of each language's probability mass spread uniformly over all pieces.
SMOOTHING = 0.01
# Fraction of a text's words that may come from any language. This caps each word's contribution,
# so that a quotation in another script cannot outweigh the surrounding text.
FOREIGN_WORD_RATE = 0.05
# For that cap, a longer run of letters (as in scripts without spaces) counts as several words.
MAX_WORD_BYTES = 16


@dataclass(frozen=True)
class LanguageModel:
    """A vocabulary rank file, language labels and a (piece, language) probability matrix."""

    rank_file: bytes
    languages: tuple[str, ...]
    probabilities: np.ndarray

    @cached_property
    def vocabulary(self) -> Vocabulary:
        """The vocabulary trie, built once per worker and freed with the broadcast model."""
        return Vocabulary(self.rank_file)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its posterior under a uniform prior."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            # The lattice stores one value per byte and language.
            for chunk in text_slices(
                texts, 4 * SLICE_BYTES // max(4, len(self.languages))
            ):
                log_probs = self._log_likelihoods(texts[chunk])
                labels[chunk] = np.array(self.languages, object)[
                    log_probs.argmax(axis=0)
                ]
                scores[chunk] = 1 / np.exp(log_probs - log_probs.max(axis=0)).sum(
                    axis=0
                )
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        has_no_letters = ~has_letter.to_numpy(zero_copy_only=False)
        labels[has_no_letters], scores[has_no_letters] = UNDETERMINED, 0.0
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang", "score"]
        )

    def _log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods indexed by (language, text), up to a constant per text."""
        words = letter_words(texts)
        lattice = Lattice(self.vocabulary, words.distinct)
        word_log_probs = lattice.log_likelihoods(
            np.log(self.probabilities, dtype=np.float32)
        )
        word_weights = np.maximum(
            pc.binary_length(words.distinct).to_numpy() / MAX_WORD_BYTES, 1
        )
        likelihoods = np.exp(
            (word_log_probs.T - word_log_probs.max(axis=1)) / word_weights, order="C"
        )
        mixture = (
            1 - FOREIGN_WORD_RATE
        ) * likelihoods + FOREIGN_WORD_RATE * likelihoods.mean(axis=0)
        scores_by_language = word_weights * np.log(mixture)
        return np.array(
            [
                np.bincount(words.owners, scores[words.codes], len(texts))
                for scores in scores_by_language
            ],
            float,
        )


def fit_language_model(
    labelled_docs: DataFrame,
    vocabulary_path: str,
    docs_per_language: int = 2000,
    max_languages: int = 256,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, using the pieces of a byte-level rank file.

    Training uses a bounded sample: about ``docs_per_language`` full documents for each of the
    ``max_languages`` most frequent labels, sampled by a hash of ``doc_id``. Rows with a null label
    or text are ignored, and rows are not deduplicated. If there is no labelled text, the model has
    no languages.
    """
    spark = labelled_docs.sparkSession
    prepare_workers(spark)
    rank_file = Path(vocabulary_path).read_bytes()
    labelled_docs = labelled_docs.select("doc_id", "text", "lang").dropna(
        subset=["text", "lang"]
    )
    doc_counts = aggregate(labelled_docs, "lang", docs="count(1)")
    doc_counts = doc_counts.orderBy(F.desc("docs"), "lang").take(max_languages)
    vocab_size = len(rank_file.splitlines())
    uniform_probs = np.full((vocab_size, len(doc_counts)), 1 / vocab_size)
    model = LanguageModel(
        rank_file, tuple(row.lang for row in doc_counts), uniform_probs
    )

    language_rows = [
        (lang, language_id, num_docs)
        for language_id, (lang, num_docs) in enumerate(doc_counts)
    ]
    languages = literal_table(
        spark, language_rows, "lang string, language long, docs long"
    )
    sample = labelled_docs.join(F.broadcast(languages), "lang").filter(
        f"pmod(xxhash64(doc_id, 'sample'), docs) < {docs_per_language}"
    )
    partial_counts = sample.select("language", "text").mapInArrow(
        _count_words, "language long, word string, occurrences long"
    )
    with scratch_scope(spark):
        word_counts = materialize(
            aggregate(
                partial_counts, "language", "word", occurrences="sum(occurrences)"
            )
        )
        for _ in range(iterations):
            model = _run_em_step(model, word_counts)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its confidence ``score`` from 0 to 1, based only on ``text``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Texts are never truncated. Ties go to the language with more labelled documents.
    Every row is scored independently, even with a null or duplicate id. Existing ``lang_pred`` and
    ``score`` columns are overwritten; other columns pass through. Empty input gives empty output.
    """
    prediction = _predict_language(docs.sparkSession, model)
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Keep rows, unchanged, with a nonzero :func:`identify_languages` score >= ``min_score``."""
    score = _predict_language(docs.sparkSession, model)["score"]
    return docs.filter((score > 0) & (score >= min_score))


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict_udf(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts)

    return predict_udf("text")


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language_id in batch["language"].unique():
            yield language_id.as_py(), batch.filter(
                pc.equal(batch["language"], language_id)
            )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language_id, batch in _split_by_language(batches):
        for chunk in text_slices(batch["text"]):
            words = letter_words(batch["text"][chunk])
            occurrences = np.bincount(words.codes, minlength=len(words.distinct))
            language_ids = np.full(len(occurrences), language_id)
            columns = {
                "language": language_ids,
                "word": words.distinct,
                "occurrences": occurrences,
            }
            yield pa.record_batch(columns)


def _compute_piece_counts(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for language_id, batch in _split_by_language(batches):
        log_probs = np.log(model.probabilities[:, language_id])
        for chunk in text_slices(batch["word"], SLICE_BYTES // 4):
            lattice = Lattice(model.vocabulary, batch["word"][chunk])
            counts = lattice.expected_counts(
                log_probs, batch["occurrences"][chunk].to_numpy()
            )
            piece_ids = np.flatnonzero(counts)
            language_ids = np.full(len(piece_ids), language_id)
            yield pa.record_batch(
                {
                    "language": language_ids,
                    "piece": piece_ids,
                    "uses": counts[piece_ids],
                }
            )


def _run_em_step(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
    """Run one EM iteration, collecting at most one row per language and piece to the driver."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)
    expected_counts = word_counts.mapInArrow(
        lambda batches: _compute_piece_counts(broadcast_model.value, batches),
        "language long, piece long, uses double",
    )
    totals = aggregate(expected_counts, "piece", "language", uses="sum(uses)").toArrow()
    broadcast_model.unpersist()

    counts = np.zeros_like(model.probabilities)
    counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
        "uses"
    ].to_numpy()
    probs = counts / np.maximum(counts.sum(axis=0), 1)
    smoothed_probs = (1 - SMOOTHING) * probs + SMOOTHING / len(counts)
    return LanguageModel(model.rank_file, model.languages, smoothed_probs)
