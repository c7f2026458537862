"""Jobs that apply the corpus operators to produce cleaned documents, findings and sequences.

Each job reads its tables from a data directory. Jobs that return documents preserve all columns, so
one job's output, saved as ``documents.parquet``, can be the next job's input. See the underlying
operator for how nulls, duplicate ids and long texts are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm import queries
from tierwise.llm.corpus import read_table, texts_by_id, refresh_char_counts
from tierwise.llm.exact_dedup import drop_exact_duplicates
from tierwise.llm.jaccard_join import drop_near_duplicates
from tierwise.llm.language_id import filter_by_language_score
from tierwise.llm.line_dedup import (
    drop_repeated_lines,
    line_hashes,
    drop_lines_using_runs,
)
from tierwise.llm.line_runs import LineRuns
from tierwise.llm.mixing import mix_documents
from tierwise.llm.packing import assemble_sequences, pack_pieces
from tierwise.llm.pii import find_personal_data, fit_span_model, redact
from tierwise.llm.pii_examples import generate_synthetic_examples
from tierwise.llm.secret_scan import find_secrets
from tierwise.llm.toxicity import drop_toxic, fit_toxicity_model
from tierwise.operators.frames import union
from tierwise.sources.storage import materialize


def filter_languages(
    spark: SparkSession, data_dir: str, min_score: float = 0.65
) -> DataFrame:
    """Keep documents whose language identification score is at least ``min_score``."""
    docs = read_table(spark, data_dir, "documents")
    return filter_by_language_score(docs, queries.train_language_model(docs), min_score)


def filter_toxic(spark: SparkSession, data_dir: str, labelled_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the data in ``labelled_dir``."""
    examples, labels = (
        read_table(spark, labelled_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity_model(examples, labels)
    return drop_toxic(read_table(spark, data_dir, "documents"), model)


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines repeated across many documents, keeping each in only one document."""
    docs = read_table(spark, data_dir, "documents")
    return refresh_char_counts(drop_repeated_lines(docs, with_counts=False))


def dedup_delivered_lines(
    spark: SparkSession, data_dir: str, state_dir: str, delivery: int
) -> DataFrame:
    """Incrementally deduplicate lines in batch ``delivery`` (0, 1, 2, ...).

    Earlier batches are counted using only their hashes in ``state_dir``; their output is not
    rewritten. Resubmitting a batch does not count it twice.
    """
    docs = read_table(spark, data_dir, "documents")
    runs = LineRuns(spark, state_dir)
    lines = materialize(line_hashes(docs))
    runs.add(delivery, lines)
    return refresh_char_counts(
        drop_lines_using_runs(docs, lines, runs, with_counts=False)
    )


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(read_table(spark, data_dir, "documents"))


def dedup_near(
    spark: SparkSession, data_dir: str, threshold: float = 0.75
) -> DataFrame:
    """Keep one document per near-duplicate group at the given Jaccard threshold."""
    return drop_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=threshold
    )


def redact_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders such as [EMAIL]."""
    docs = read_table(spark, data_dir, "documents")
    pii_spans = find_personal_data(
        docs, fit_span_model(generate_synthetic_examples(spark))
    )
    secret_spans = _explode_findings(find_secrets(texts_by_id(docs)))
    return refresh_char_counts(redact(docs, union([pii_spans, secret_spans])))


def mix_sources(
    spark: SparkSession, data_dir: str, budget: float = queries.MIX_BUDGET
) -> DataFrame:
    """Downsample or upsample sources to a total of ``budget`` times the corpus word count."""
    docs = read_table(spark, data_dir, "documents")
    return mix_documents(docs, queries.MIX_WEIGHTS, budget, queries.MIX_MAX_PASSES)


def scan_secrets(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """Return the location of every secret. Texts already in the ledger are not rescanned."""
    return _explode_findings(
        find_secrets(read_table(spark, data_dir, "documents"), ledger_dir=state_dir)
    )


def write_sequences(
    spark: SparkSession, data_dir: str, tokens: int = queries.SEQUENCE_TOKENS
) -> DataFrame:
    """Pack token ids into training sequences, with the start offset of each piece."""
    pieces = queries.document_pieces(read_table(spark, data_dir, "documents"), tokens)
    return assemble_sequences(pack_pieces(pieces, tokens))


def _explode_findings(scan_results: DataFrame) -> DataFrame:
    return scan_results.selectExpr("path.doc_id", "inline(findings)")
