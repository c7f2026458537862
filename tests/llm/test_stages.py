"""Test resuming a multi-stage pipeline after an interruption."""

import pytest

from tests.llm.corpora import collect_by_id, documents
from tierwise.llm.stages import run_stages


@pytest.fixture
def corpus(spark, tmp_path):
    documents(spark, {1: "a", 2: None}).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    return str(tmp_path)


def make_edit_stage(name, text_expr, calls):
    """Build a stage that replaces the text column with a SQL expression and records each call."""

    def stage(spark, docs, data_dir):
        calls.append(name)
        return docs.selectExpr("doc_id", f"{text_expr} AS text")

    return name, stage


def test_interrupted_run_resumes_after_last_completed_stage(spark, corpus, tmp_path):
    calls, output_dir = [], tmp_path / "out"
    first = make_edit_stage("first", "upper(text)", calls)
    second = make_edit_stage("second", "text || '!'", calls)
    failing = make_edit_stage(
        "second", "IF(doc_id = 2, raise_error('stopped on purpose'), text)", calls
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        run_stages(spark, [first, failing], corpus, str(output_dir))
    assert collect_by_id(
        run_stages(spark, [first, second], corpus, str(output_dir))
    ) == {1: ("A!",), 2: (None,)}
    assert calls == ["first", "second", "second"]

    next(output_dir.glob("first/*/_SUCCESS")).unlink()
    assert collect_by_id(
        run_stages(spark, [first, second], corpus, str(output_dir))
    ) == {1: ("A!",), 2: (None,)}
    assert len(calls) == 3


def test_rejects_output_dir_written_with_different_settings(
    spark, corpus, sample_corpus, tmp_path
):
    output_dir = str(tmp_path / "out")
    stages = [make_edit_stage("only", "text", [])]
    run_stages(spark, stages, corpus, output_dir)
    with pytest.raises(ValueError, match="other settings"):
        run_stages(spark, stages, sample_corpus, output_dir)
    with pytest.raises(ValueError, match="other settings"):
        run_stages(
            spark, [make_edit_stage("earlier", "text", []), *stages], corpus, output_dir
        )
