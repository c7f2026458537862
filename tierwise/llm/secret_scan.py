"""Incrementally scan every version of every file for credentials.

Each text is a *blob*, content-addressed by its SHA-256. A ledger records the result of every
(blob, rule version) pair scanned so far, including those without findings. A scan processes only
the pairs missing from the ledger: new texts against all rules, and known texts against new or
changed rules. Findings are then joined back to every path that contains the blob. The ledger stores
only offsets, never the secrets themselves.

The ledger is bucketed by blob and compacted as it grows (``sorted_runs``), so a scan shuffles only
its input and never the ledger.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh3_64_hexdigest

from tierwise.functions.literals import array, literal
from tierwise.llm.corpus import keeps_only_its_result
from tierwise.llm.skew import lookup
from tierwise.llm.sorted_runs import RunLayout, SortedRuns
from tierwise.llm.workers import prepare_workers
from tierwise.operators.frames import aggregate, project
from tierwise.sources.storage import materialize, scratch_folder

_LEDGER_LAYOUT = RunLayout(
    key="blob",
    values="""rules array<string>,
        findings array<struct<start: bigint, end: bigint, kind: string, rule: string>>""",
    # Use collect_set, not collect_list: a row duplicated across tasks is scanned by each of them.
    combined={name: f"flatten(collect_set({name}))" for name in ("rules", "findings")},
)
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "kind": pa.string(),
            "rule": pa.string(),
        }
    )
)


@dataclass(frozen=True)
class Rule:
    """A detection rule that reports the full leftmost non-overlapping matches of ``pattern``.

    A match counts if capture ``group`` has at least ``min_length`` characters. The pattern must
    behave the same in RE2, which prefilters the texts, and Python's ``re``, which locates matches.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """A hash that changes whenever the rule changes."""
        return xxh3_64_hexdigest(repr(astuple(self)).encode())

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Return the start and exclusive end of each finding, in code points."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return (
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        )


# Assignments to common secret variable names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)
_KEY_LABEL = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
# Match through the END line or, if the key is truncated, just the Base64 lines.
_KEY_BODY = rf"(?:[^-]*(?:-[^-]+)*-----END {_KEY_LABEL}|(?:\s+[A-Za-z0-9+/=]{{32,}})*)"
# The base rules plus credentials with a documented format.
RULES = (
    *BASE_RULES,
    Rule("private_key", f"-----BEGIN {_KEY_LABEL}{_KEY_BODY}"),
    Rule("jwt", r"\beyJ[\w-]{8,1000}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"\bBearer [\w.~+/-]{20,}=*"),
    Rule("url_password", r"://[\w.%+-]+:[\w.%+!$*~=-]+@"),
    Rule("service_token", r"\b(gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_)[\w-]{20,}"),
)


@keeps_only_its_result
def find_secrets(
    versions: DataFrame,
    path: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Return the ``path`` struct, ``blob`` and ``findings`` for each row of ``versions``.

    ``path`` lists the columns that locate a ``text``, such as repository, file and commit. Findings
    are structs of start, end (exclusive, in code points) and kind, sorted by start and then by rule
    order. Without ``ledger_dir``, no state is persisted between scans; with it, scans must not run
    concurrently.

    Null texts are treated as empty, and long texts are never truncated. Every input row produces an
    output row, even with a null or duplicate path. Other columns are ignored. Empty input produces
    empty output.
    """
    spark = versions.sparkSession
    prepare_workers(spark)
    ledger = SortedRuns(spark, ledger_dir or scratch_folder(spark), _LEDGER_LAYOUT)
    ledger.widen()
    texts = project(
        versions, path=f"struct({', '.join(path)})", text="coalesce(text, '')"
    )
    texts = project(texts, "*", place="xxhash64(path)", blob="unhex(sha2(text, 256))")
    paths = materialize(texts.drop("text"))

    current_rules = (
        f"CAST({array(literal(rule.version) for rule in rules)} AS ARRAY<STRING>)"
    )
    blobs = ledger.aligned(aggregate(paths, "blob", place="min(place)"))
    scan_history = ledger.combined(ledger.entries())
    pending_rules = f"array_except({current_rules}, coalesce(rules, array()))"
    pending_blobs = project(
        blobs.join(scan_history, "blob", "left"), "blob", "place", rules=pending_rules
    )
    pending_blobs = materialize(pending_blobs.filter("size(rules) > 0"))
    if not pending_blobs.isEmpty():
        # Read each blob's text from a single path, so its duplicates are not shuffled to one task.
        pending_texts = texts.join(
            pending_blobs, ["blob", "place"]
        ).sortWithinPartitions("blob", "place")
        pending_texts = pending_texts.select("blob", "rules", "text")
        scan_results = pending_texts.mapInArrow(
            partial(_scan, rules), _LEDGER_LAYOUT.columns
        )
        ledger.append(ledger.combined(ledger.aligned(scan_results)))
    ledger.compact()

    ranked_expr = f"""transform(
        filter(findings, it -> array_contains({current_rules}, it.rule)),
        it -> struct(it.start, array_position({current_rules}, it.rule), it.end, it.kind))"""
    findings_expr = (
        f"transform(array_sort({ranked_expr}), it -> struct(it.start, it.end, it.kind))"
    )
    flagged_blobs = ledger.combined(ledger.entries().filter("size(findings) > 0"))
    path_findings = lookup(
        paths,
        project(flagged_blobs, "blob", findings=findings_expr),
        ["blob"],
        "place",
        "left",
    )
    return project(
        path_findings, "path", "blob", findings="coalesce(findings, array())"
    )


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return a row per scanned blob with the versions of the ``rules`` run and their ``findings``."""
    ledger = SortedRuns(spark, ledger_dir, _LEDGER_LAYOUT)
    return ledger.combined(ledger.entries())


def _scan(
    rules: Sequence[Rule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply the pending rules to texts already sorted by blob, skipping duplicate rows."""
    previous_blob = None
    for batch in batches:
        blobs = [previous_blob, *batch["blob"].to_pylist()]
        previous_blob = blobs[-1]
        batch = batch.filter(pa.array([a != b for a, b in pairwise(blobs)], pa.bool_()))
        pending_rules = batch["rules"].flatten()
        pending_rows = pc.list_parent_indices(batch["rules"])

        findings = [[] for _ in range(len(batch))]
        for rule in rules:
            rule_fields = {"kind": rule.kind, "rule": rule.version}
            rows = pending_rows.filter(pc.equal(pending_rules, rule.version))
            match_mask = pc.match_substring_regex(
                batch["text"].take(rows), rule.pattern
            )
            for row in rows.filter(match_mask).to_pylist():
                spans = rule.spans(batch["text"][row].as_py())
                findings[row] += [
                    {"start": start, "end": end, **rule_fields} for start, end in spans
                ]
        yield batch.drop_columns("text").append_column(
            "findings", pa.array(findings, _FINDINGS_TYPE)
        )
