"""Toxicity scoring with a factorization machine over hashed terms.

The model learns pairwise term interactions as well as a weight per term. An insult combined with
the mention of a group can therefore outweigh the two separately, which no additive model captures.

A text's terms are its words, plus word prefixes to cover inflected forms. Spark counts the terms in
the labelled sample and selects those most informative about the label, along with the most frequent
ones, which may be uninformative alone but useful in interactions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm.corpus import deduplicate_by_id
from tierwise.llm.factorization import (
    FactorizationMachine,
    TrainingConfig,
    ParameterScales,
    fit_factorization_machine,
)
from tierwise.llm.words import (
    hash_words,
    letter_words,
    find_sorted_indices,
    run_starts,
    text_slices,
)
from tierwise.llm.workers import prepare_workers
from tierwise.operators.frames import aggregate, extend, project
from tierwise.operators.selection import top_n_rows
from tierwise.sources.storage import materialize, scratch_scope

TERM_BITS = 31
STEM_LENGTHS = (4, 6)
# Soft shrinkage thresholds: a term's weight is damped until its G statistic reaches about the first
# value, and its factor vector until its document frequency reaches about the second.
WEIGHT_MIN_G_STATISTIC = 20.0
FACTOR_MIN_DOC_FREQ = 50


@dataclass(frozen=True)
class ToxicityModel:
    """A sorted vocabulary of term hashes and a factorization machine over their indices."""

    terms: np.ndarray
    machine: FactorizationMachine

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        scores = np.empty(len(texts))
        for chunk in text_slices(texts):
            rows, term_indices = _extract_terms(texts[chunk], self.terms)
            scores[chunk] = self.machine.probabilities(
                rows, term_indices, chunk.stop - chunk.start
            )
        return scores


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_informative_terms: int = 2048,
    max_frequent_terms: int = 256,
    how: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model to predict ``toxic`` (0 or 1) from ``text``, joining labels on ``doc_id``.

    At most ``max_examples`` labelled ids are sampled by hash. The vocabulary is selected from their
    full texts and capped by ``max_informative_terms`` and ``max_frequent_terms``. The driver
    collects one bit per example and term.

    Null ids and labels are ignored. Rows are deduplicated by id, using the maximum label. With no
    training examples, every text gets the same score below 0.5.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    valid_labels = labels.select("doc_id", "toxic").dropna()
    sample = aggregate(valid_labels, "doc_id", label="int(max(int(toxic)) > 0)")
    hashed_df = extend(sample, draw="shiftrightunsigned(xxhash64(doc_id), 11)")
    sample = top_n_rows(hashed_df, "draw", "doc_id", max_examples)

    @F.arrow_udf("array<int>")
    def hash_terms(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_term_lists(texts[chunk]) for chunk in text_slices(texts)]
        )

    with scratch_scope(spark):
        texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        examples = texts.select("doc_id", "label", hash_terms("text").alias("terms"))
        examples = deduplicate_by_id(materialize(examples), content="terms")
        stats_df = materialize(_term_g_statistics(examples))
        informative_df = stats_df.orderBy(F.desc("evidence"), "term").limit(
            max_informative_terms
        )
        frequent_df = stats_df.orderBy(F.desc("holders"), "term").limit(
            max_frequent_terms
        )
        vocabulary = (
            informative_df.union(frequent_df).distinct().toArrow().sort_by("term")
        )
        terms, doc_freqs, g_stats = (column.to_numpy() for column in vocabulary.columns)
        features, targets = _collect_examples(examples, terms)

    # More terms per text means more pairwise interactions in the sum, so each must be smaller.
    terms_per_text = max(1, doc_freqs.sum() / max(1, len(features)))
    scales = ParameterScales(
        weights=np.square(g_stats / (g_stats + WEIGHT_MIN_G_STATISTIC)),
        factors=doc_freqs / (doc_freqs + FACTOR_MIN_DOC_FREQ) / np.sqrt(terms_per_text),
    )
    return ToxicityModel(
        terms, fit_factorization_machine(features, targets, scales, how)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1 that depends only on ``text``.

    A null or empty text scores like one with no known terms, and texts are never truncated. Every
    row is scored, even with a null or duplicate id. Other columns pass through, but an existing
    ``score`` is overwritten. Empty input produces empty output.
    """
    return docs.withColumn("score", _toxicity_column(docs.sparkSession, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, that :func:`score_toxicity` scores below ``threshold``."""
    return docs.filter(_toxicity_column(docs.sparkSession, model) < threshold)


def _toxicity_column(spark: SparkSession, model: ToxicityModel) -> Column:
    prepare_workers(spark)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return toxicity("text")


def _extract_terms(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, term hash) pairs.

    If ``vocabulary`` is given, hashes are replaced by their index in it and unknown terms dropped.
    """
    words = letter_words(texts)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    forms = [(hash_words(words.distinct), word_lengths > 0)]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.distinct, 0, length).dictionary_encode()
        forms.append(
            (
                ~hash_words(stems.dictionary)[stems.indices.to_numpy()],
                word_lengths > length,
            )
        )

    pairs = []
    for hashes, mask in forms:
        terms = (hashes >> (64 - TERM_BITS)).astype(np.int64)
        terms = terms if vocabulary is None else find_sorted_indices(vocabulary, terms)
        term_ids = np.where(mask, terms, -1)[words.codes]
        pairs.append(words.owners[term_ids >= 0] << TERM_BITS | term_ids[term_ids >= 0])
    sorted_pairs = np.sort(np.concatenate(pairs))
    return np.divmod(sorted_pairs[run_starts(sorted_pairs)], 1 << TERM_BITS)


def _term_lists(texts: pa.Array) -> pa.Array:
    rows, terms = _extract_terms(texts)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), terms.astype(np.int32))


def _term_g_statistics(examples: DataFrame) -> DataFrame:
    """Compute the G statistic of term presence against the label, for terms in 2+ examples."""
    total, n_toxic = aggregate(
        examples, total="count(1)", toxic="count_if(label = 1)"
    ).first()
    exploded = project(examples, "label", term="explode(terms)")
    counts = aggregate(exploded, "term", holders="count(1)", bad="sum(label)").filter(
        "holders > 1"
    )
    contingency_cells = [
        ("bad", "holders", n_toxic),
        ("holders - bad", "holders", total - n_toxic),
        (f"{n_toxic} - bad", f"{total} - holders", n_toxic),
        (f"{total - n_toxic} - holders + bad", f"{total} - holders", total - n_toxic),
    ]
    log_likelihood_ratio = " + ".join(
        f"IF({observed} > 0, ({observed}) * ln(({observed}) * {total} / (({row_sum}) * {col_sum})), 0)"
        for observed, row_sum, col_sum in contingency_cells
    )
    return project(
        counts, "term", "holders", evidence=f"greatest(2 * ({log_likelihood_ratio}), 0)"
    )


def _collect_examples(
    examples: DataFrame, terms: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect each example's vocabulary indices and label, ordered by ``doc_id``."""

    @F.arrow_udf("binary")
    def to_bitmap(lists: pa.Array) -> pa.Array:
        indices = find_sorted_indices(terms, lists.flatten().to_numpy())
        mask = np.zeros((len(lists), len(terms)), bool)
        mask[
            pc.list_parent_indices(lists).to_numpy()[indices >= 0],
            indices[indices >= 0],
        ] = True
        return pa.array(
            [row.tobytes() for row in np.packbits(mask, axis=1)], pa.binary()
        )

    table = examples.select(
        "doc_id", "label", to_bitmap("terms").alias("bits")
    ).toArrow()
    table = table.sort_by("doc_id")
    features = [
        np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8))).astype(np.int32)
        for bits in table["bits"].to_pylist()
    ]
    return features, table["label"].to_numpy()
