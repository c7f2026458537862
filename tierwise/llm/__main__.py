"""Run a corpus job or report on a data directory, and write the result as a new table."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from tierwise.llm import jobs, queries
from tierwise.session import start_session
from tierwise.sources.storage import exists, scratch_scope

_CLEANING_JOBS = (
    jobs.filter_languages,
    jobs.filter_toxic,
    jobs.dedup_lines,
    jobs.dedup_delivered_lines,
    jobs.dedup_exact,
    jobs.dedup_near,
    jobs.redact_documents,
    jobs.mix_sources,
)
_REPORTS = (
    queries.repeated_lines,
    queries.secret_findings,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.personal_data,
    queries.packed_sequences,
    queries.document_languages,
    queries.source_mix,
    queries.embedding_duplicates,
    queries.toxicity_scores,
)
# Output table name for each command.
OUTPUT_TABLES = {
    **dict.fromkeys(_CLEANING_JOBS, "documents.parquet"),
    jobs.scan_secrets: "secrets.parquet",
    jobs.write_sequences: "sequences.parquet",
    **{report: report.__name__ for report in _REPORTS},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command. Never overwrites an existing table."""
    parser = argparse.ArgumentParser(prog="python -m tierwise.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in OUTPUT_TABLES:
        name = job.__name__.replace("_", "-")
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_options(subparser, job)
    options = vars(parser.parse_args(argv))

    job = options.pop("job")
    spark = start_session(options.pop("local"))
    output_path = f"{options.pop('output')}/{OUTPUT_TABLES[job]}"
    if exists(spark, output_path):
        parser.error(f"{output_path} exists already")
    with scratch_scope(spark):
        job(spark, **options).write.parquet(output_path)


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add an option for each job parameter after the session, required if it has no default."""
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        required = parameter.default is parameter.empty
        parser.add_argument(
            "--" + parameter.name.removesuffix("_dir").replace("_", "-"),
            dest=parameter.name,
            type=parameter.annotation,
            required=required,
            default=parameter.default,
            help=None if required else "default: %(default)s",
        )
    parser.add_argument(
        "--output", required=True, help=f"folder to write {OUTPUT_TABLES[job]} to"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.set_defaults(job=job)


if __name__ == "__main__":
    main()
