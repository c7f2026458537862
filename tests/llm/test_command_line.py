"""CLI tests for the corpus jobs. All toxic terms, addresses and credentials are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.comparing import get_file_mtimes
from tests.llm.corpora import documents, generate_words, read_column_by_id
from tierwise.llm.__main__ import main
from tierwise.llm.corpus import read_table, resolve_vocabulary_path
from tierwise.llm.queries import TOKENIZER

BOILERPLATE_LINE = "All rights in this page are reserved"


@pytest.fixture
def folder_of(spark, tmp_path_factory):
    def write_corpus(texts):
        data_dir = tmp_path_factory.mktemp("corpus")
        docs = documents(spark, texts).selectExpr(
            "*", "'aa' AS lang", "'web' AS source", "bigint(length(text)) AS n_chars"
        )
        docs.write.parquet(str(data_dir / "documents.parquet"))
        return str(data_dir)

    return write_corpus


@pytest.fixture
def run(tmp_path_factory):
    def run_command(command, data_dir, *options):
        output_dir = str(tmp_path_factory.mktemp(command))
        main([command, "--data", data_dir, "--output", output_dir, *map(str, options)])
        return output_dir

    return run_command


def test_writes_result_under_query_name(spark, sample_corpus, sample_texts, tmp_path):
    args = ["exact-duplicates", "--data", sample_corpus, "--output", str(tmp_path)]
    main(args)
    with pytest.raises(SystemExit):
        main(args)
    assert spark.read.parquet(str(tmp_path / "exact_duplicates")).count() == len(
        sample_texts
    )


def test_jobs_can_be_chained(spark, folder_of, run):
    text = " ".join(generate_words(60, 1))
    texts = {1: text, 2: text, 3: f"{text} more", 4: "404", 5: None}
    input_dir = data_dir = folder_of(
        texts
        | {doc_id: f"{BOILERPLATE_LINE}\nno {doc_id} here" for doc_id in (6, 7, 8)}
    )
    for command in ("filter-languages", "dedup-exact", "dedup-lines", "dedup-near"):
        data_dir = run(command, data_dir)
    mixed_df = read_table(
        spark, run("mix-sources", data_dir, "--budget", 2), "documents"
    )

    deduplicated_rows = [
        (1, text),
        (6, "no 6 here"),
        (7, "no 7 here"),
        (8, f"{BOILERPLATE_LINE}\nno 8 here"),
    ]
    assert sorted(mixed_df.select("doc_id", "text").collect()) == sorted(
        deduplicated_rows * 2
    )
    assert mixed_df.dtypes == read_table(spark, input_dir, "documents").dtypes
    assert mixed_df.filter("n_chars != length(text)").isEmpty()


def test_incremental_dedup_drops_lines_seen_in_earlier_deliveries(
    spark, folder_of, run, tmp_path
):
    def process_delivery(delivery_number, *doc_ids):
        data_dir = folder_of(dict.fromkeys(doc_ids, f"news\n{BOILERPLATE_LINE}"))
        output_dir = run(
            "dedup-delivered-lines",
            data_dir,
            "--state",
            tmp_path,
            "--delivery",
            delivery_number,
        )
        return read_column_by_id(spark, output_dir, "text")

    assert (
        process_delivery(0, 8, 9)
        == process_delivery(0, 8, 9)
        == dict.fromkeys((8, 9), f"news\n{BOILERPLATE_LINE}")
    )
    assert process_delivery(1, 1) == {1: "news"}


def test_drops_toxic_documents_and_leaves_others_unchanged(spark, folder_of, run):
    labelled_dir = folder_of(
        {
            n: " ".join(generate_words(10, n) + ["grox"] * (n % 4 == 0))
            for n in range(400)
        }
    )
    labels_df = spark.range(400).selectExpr("id AS doc_id", "int(id % 4 = 0) AS toxic")
    labels_df.write.parquet(f"{labelled_dir}/labels.parquet")
    data_dir = folder_of({1: "kalo grox", 2: "kalo mine", 3: None})
    filtered_df = read_table(
        spark, run("filter-toxic", data_dir, "--labelled", labelled_dir), "documents"
    )
    assert (
        sorted(filtered_df.collect())
        == sorted(read_table(spark, data_dir, "documents").collect())[1:]
    )


def test_redacts_both_pii_and_secrets(spark, folder_of, run):
    texts = {
        1: "é mail someone@example.org, token=0123456789abcdef01 ok",
        2: "clean",
        3: None,
    }
    output_dir = run("redact-documents", folder_of(texts))
    assert read_column_by_id(spark, output_dir, "text") == texts | {
        1: "é mail [EMAIL], [ASSIGN] ok"
    }
    assert read_column_by_id(spark, output_dir, "n_chars") == {1: 27, 2: 5, 3: None}


def test_second_secret_scan_reuses_cached_results(spark, folder_of, run, tmp_path):
    run(
        "scan-secrets",
        folder_of({1: "0123456789abcdef", 2: "clean"}),
        "--state",
        tmp_path,
    )
    mtimes_before = get_file_mtimes(tmp_path)
    output_dir = run(
        "scan-secrets", folder_of({3: "0123456789abcdef"}), "--state", tmp_path
    )
    assert read_table(spark, output_dir, "secrets").collect() == [(3, 0, 16, "hex")]
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_sequences_contain_all_document_tokens(spark, folder_of, run):
    texts = {doc_id: " ".join(generate_words(doc_id, doc_id)) for doc_id in range(12)}
    output_dir = run("write-sequences", folder_of(texts), "--tokens", 64)
    segments = []
    for sequence in read_table(spark, output_dir, "sequences").collect():
        token_ids = np.frombuffer(sequence.ids, "<u4")
        assert len(token_ids) <= 64
        segments += [
            segment.tolist() for segment in np.split(token_ids, sequence.offsets[1:])
        ]
    encode = Tokenizer.from_file(resolve_vocabulary_path(TOKENIZER)).encode
    expected = [
        [*encode(text, add_special_tokens=False).ids, 0] for text in texts.values()
    ]
    assert sorted(segments) == sorted(expected)
