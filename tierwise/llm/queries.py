"""Run each corpus operator with production settings on the full tables in a data directory.

Reports contain hashes instead of texts and token ids, so that two runs are cheap to compare.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tierwise.functions.literals import array, literal
from tierwise.llm.corpus import in_fold, read_table, resolve_vocabulary_path
from tierwise.llm.embedding_dedup import embedding_groups
from tierwise.llm.exact_dedup import exact_duplicate_groups
from tierwise.llm.jaccard_join import near_duplicate_groups
from tierwise.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from tierwise.llm.line_dedup import drop_repeated_lines
from tierwise.llm.mixing import cyclic_weights, plan_mix
from tierwise.llm.packing import pack_pieces
from tierwise.llm.pii import find_personal_data, fit_span_model
from tierwise.llm.pii_candidates import KINDS
from tierwise.llm.pii_examples import generate_synthetic_examples
from tierwise.llm.secret_scan import BASE_RULES, find_secrets
from tierwise.llm.tokenizing import tokenize_documents
from tierwise.llm.toxicity import fit_toxicity_model, score_toxicity
from tierwise.operators.frames import aggregate, extend, project

LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
LANGUAGE_HELD_OUT = in_fold(4, 2)
TOXICITY_HELD_OUT = in_fold(5, 0)

MIX_WEIGHTS = cyclic_weights(3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_PASSES = 2

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's line count, number of duplicate lines dropped and cleaned text hash."""
    cleaned = drop_repeated_lines(_texts(spark, data_dir))
    return project(
        cleaned, "doc_id", "n_lines", "n_dropped", kept_sha256="sha2(text, 256)"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's findings, with counts and a hash of those from the base rules."""
    kinds = [rule.kind for rule in BASE_RULES]
    findings = project(
        find_secrets(_texts(spark, data_dir)),
        "path.doc_id",
        spans="findings",
        base=f"filter(findings, it -> array_contains({array(map(literal, kinds))}, it.kind))",
    )
    return _span_report(findings, kinds)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group: the retained copy, group size and text hash."""
    groups = exact_duplicate_groups(_texts(spark, data_dir))
    return groups.withColumnRenamed("digest", "text_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 5-word shingle count and its group at a Jaccard threshold of 0.75."""
    return near_duplicate_groups(_texts(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a hash of the ``certain`` ones."""
    docs = _texts(spark, data_dir)
    spans = find_personal_data(docs, fit_span_model(generate_synthetic_examples(spark)))
    span_expr = f"struct(array_position({array(map(literal, KINDS))}, kind), start, end, kind, certain)"
    spans_by_doc = aggregate(
        spans, "doc_id", found=f"sort_array(collect_list({span_expr}))"
    )
    all_docs = (
        docs.select("doc_id").dropna().distinct().join(spans_by_doc, "doc_id", "left")
    )
    findings = extend(all_docs, spans="coalesce(found, array())")
    return _span_report(extend(findings, base="filter(spans, it -> it.certain)"), KINDS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each piece's position in its document, token checksum and sequence assignment."""
    return build_packing_plan(_texts(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_language_model(docs)
    )
    return predictions.selectExpr(
        "doc_id", f"{LANGUAGE_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count, its source's total and target, and the words sampled."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, MIX_WEIGHTS, [MIX_BUDGET], MIX_MAX_PASSES)
    return project(
        plan, "doc_id", "size", "source_size", "target", taken="size * copies"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's same-label matches at cosine 0.93, its group and whether it is kept."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and whether its label was held out from training."""
    docs = _texts(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").filter(f"NOT {TOXICITY_HELD_OUT}")
    return score_toxicity(docs, fit_toxicity_model(docs, labels)).selectExpr(
        "doc_id",
        f"{TOXICITY_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train the language identification model on labelled documents, holding out a quarter."""
    train_docs = docs.filter(f"NOT {LANGUAGE_HELD_OUT}")
    return fit_language_model(train_docs, resolve_vocabulary_path(LANGUAGE_VOCABULARY))


def document_pieces(docs: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize the documents and split their token ids into pieces that fit in a sequence."""
    return tokenize_documents(
        docs,
        resolve_vocabulary_path(TOKENIZER),
        capacity,
        END_OF_DOCUMENT,
        by_word=True,
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign document pieces to sequences, replacing their token ids with a CRC-32 checksum."""
    pieces = extend(document_pieces(docs), ids_crc32="crc32(ids)")
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _span_report(findings: DataFrame, kinds: Sequence[str]) -> DataFrame:
    span_list_template = "array_join(transform({}, it -> concat(it.kind, ':', it.start, ':', it.end)), ',')"
    return project(
        findings,
        "doc_id",
        **{
            f"n_{kind}": f"bigint(size(filter(base, it -> it.kind = '{kind}')))"
            for kind in kinds
        },
        base_sha256=f"sha2({span_list_template.format('base')}, 256)",
        spans=span_list_template.format("spans"),
    )
