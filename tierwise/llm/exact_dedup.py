"""Exact deduplication using a three-stage salted aggregation to avoid skew from repeated texts.

Each input task first reduces its own duplicates to one candidate. Tasks are spread over a fixed
number of salts, and the candidates are merged per salt, then across salts. All three stages group
by the full content as well as its digest, so hash collisions never merge different texts.
"""

from pyspark.sql import DataFrame

from tierwise.functions.literals import literal
from tierwise.llm.corpus import (
    WHITE_SPACE,
    keeps_only_its_result,
    texts_by_id,
    join_decisions,
)
from tierwise.llm.skew import lookup
from tierwise.operators.frames import aggregate, extend, project
from tierwise.sources.storage import materialize

SHA_256 = "sha2(content, 256)"


@keeps_only_its_result
def exact_duplicate_groups(
    docs: DataFrame, salts: int = 64, digest: str = SHA_256
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each document.

    Texts are duplicates if their ``content`` (the text without ASCII whitespace) is equal. Each
    group keeps the text with the most code points, with ties broken by lowest id. ``digest`` is a
    SQL expression over ``content``; a weak hash hurts performance but does not change the groups.

    Null, empty and blank texts form one group. Texts are compared in full, regardless of length.
    Rows with a null id are dropped, and duplicate ids count once, using the greatest text. Other
    columns are ignored, and empty input produces empty output.
    """
    content_expr = "text"
    for char in WHITE_SPACE:
        content_expr = f"replace({content_expr}, {literal(char)}, '')"
    normalised = project(
        texts_by_id(docs),
        "doc_id",
        content=content_expr,
        rank="struct(-length(text) AS short, doc_id)",
    )
    normalised = extend(normalised, digest=digest)

    # Each task has a single salt, so map-side partial aggregation serves as the first stage.
    salted = extend(normalised, salt=f"spark_partition_id() % {salts}")
    salted_groups = aggregate(
        salted, "digest", "content", "salt", rank="min(rank)", n="count(1)"
    )
    merged_groups = aggregate(
        salted_groups.repartition("digest"),
        "digest",
        "content",
        keep_id="min(rank).doc_id",
        group_size="sum(n)",
    )
    # Join documents to their groups on the digest, comparing content only on hash collisions.
    content_if_collision = "IF(count(1) OVER (PARTITION BY digest) > 1, content, NULL)"
    groups = materialize(
        project(
            merged_groups, "digest", "keep_id", "group_size", proof=content_if_collision
        )
    )

    has_collisions = not groups.filter("proof IS NOT NULL").isEmpty()
    members = project(
        normalised, "doc_id", "digest", content="content" if has_collisions else "''"
    )
    matched = lookup(materialize(members), groups, ["digest"], spread_by="doc_id")
    return matched.filter("proof IS NULL OR proof = content").selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "digest"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that :func:`exact_duplicate_groups` keeps, with all their columns."""
    duplicate_ids = exact_duplicate_groups(docs).filter("NOT kept").select("doc_id")
    return join_decisions(docs, duplicate_ids, "anti").select("row.*")
