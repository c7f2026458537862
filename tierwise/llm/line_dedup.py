"""Remove boilerplate lines repeated across documents, such as navigation, notices and footers.

Only line hashes are counted and joined; they are added to :class:`LineRuns` in batches.
Everything runs in Spark SQL. For incremental deduplication, persist the runs between batches::

    runs = LineRuns(spark, state_dir)
    lines = materialize(line_hashes(new_docs))
    runs.add(batch_id, lines)
    cleaned = drop_lines_using_runs(new_docs, lines, runs)
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.functions.literals import literal
from tierwise.llm.corpus import (
    WHITE_SPACE,
    keeps_only_its_result,
    texts_by_id,
    join_decisions,
)
from tierwise.llm.line_runs import LineRuns
from tierwise.llm.skew import lookup
from tierwise.operators.frames import aggregate, extend, project
from tierwise.sources.storage import materialize, scratch_folder

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NEWLINE = literal("\n")


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_docs: int = 3,
    batches: int = 3,
    fan_in: int = 2,
    with_counts: bool = True,
) -> DataFrame:
    """Remove repeated lines from ``text``, optionally adding ``n_lines`` and ``n_dropped``.

    A line whose key (see :func:`line_hashes`) occurs in at least ``min_docs`` documents is removed
    from all but the one with the maximum id, which keeps every occurrence. ``batches`` and
    ``fan_in`` affect the layout of the runs, never the result.

    A null or empty text counts as one empty line, and a text with all lines removed becomes empty.
    Texts are never truncated. Rows with a null id are dropped, and duplicate ids resolve to the
    maximum text. The count columns overwrite any with the same names; other columns pass through.
    Empty input gives empty output.
    """
    positions = _find_repeats_in_corpus(
        line_hashes(docs, min_chars), min_docs, batches, fan_in
    )
    return _drop_lines_at_positions(docs, positions, with_counts)


def line_hashes(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """Return each line's ``doc_id``, position (``place``) and 128-bit key hash (``line_hash``).

    The key is the line with ASCII whitespace trimmed and A-Z lowercased. Lines whose key is shorter
    than ``min_chars`` are skipped.
    """
    lines = texts_by_id(docs).selectExpr(
        "doc_id", f"posexplode(split(text, {_NEWLINE})) AS (place, line)"
    )
    trimmed_lines = project(
        lines, "doc_id", "place", bare=f"btrim(line, {literal(WHITE_SPACE)})"
    )
    # On pure ASCII, lower() is equivalent to translate() and much faster.
    key = f"""IF(octet_length(bare) = length(bare), lower(bare),
                 translate(bare, '{_UPPER_CASE}', '{_UPPER_CASE.lower()}'))"""
    eligible_lines = trimmed_lines.filter(f"length(bare) >= {min_chars}")
    return project(
        eligible_lines,
        "doc_id",
        "place",
        line_hash=f"unhex(left(sha2({key}, 256), 32))",
    )


def drop_lines_using_runs(
    docs: DataFrame, lines: DataFrame, runs: LineRuns, with_counts: bool = True
) -> DataFrame:
    """Like :func:`drop_repeated_lines`, but with the documents' hashed lines and existing runs."""
    return _drop_lines_at_positions(
        docs, _find_repeated_positions(lines, runs), with_counts
    )


@keeps_only_its_result
def _find_repeats_in_corpus(
    lines: DataFrame, min_docs: int, batches: int, fan_in: int
) -> DataFrame:
    spark = lines.sparkSession
    lines = materialize(lines)
    runs = LineRuns(spark, scratch_folder(spark), min_docs, fan_in)
    for batch_id in range(batches):
        runs.add(
            batch_id, lines.filter(f"pmod(xxhash64(doc_id), {batches}) = {batch_id}")
        )
    return _find_repeated_positions(lines, runs)


def _find_repeated_positions(lines: DataFrame, runs: LineRuns) -> DataFrame:
    """Return the positions (``places``) of the lines to drop from each affected document."""
    repeated_lines = lookup(lines, runs.repeated(), ["line_hash"], spread_by="doc_id")
    return aggregate(
        repeated_lines.filter("doc_id != keeper"),
        "doc_id",
        places="collect_list(place)",
    )


def _drop_lines_at_positions(
    docs: DataFrame, positions: DataFrame, with_counts: bool
) -> DataFrame:
    joined = join_decisions(docs, positions, "left")
    with_lines = extend(joined, lines=f"split(coalesce(row.text, ''), {_NEWLINE})")
    retained_expr = "transform(array_except(sequence(0, size(lines) - 1), places), place -> lines[place])"
    text_expr = f"IF(places IS NULL, coalesce(row.text, ''), array_join({retained_expr}, {_NEWLINE}))"
    row = F.col("row").withField("text", F.expr(text_expr))
    if with_counts:
        row = row.withField("n_lines", F.expr("bigint(size(lines))"))
        row = row.withField(
            "n_dropped", F.expr("bigint(coalesce(array_size(places), 0))")
        )
    return with_lines.select(row.alias("row")).select("row.*")
