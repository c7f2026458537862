"""From raw documents to a plan of training sequences, in five stages.

Each stage takes a Spark session, the previous stage's output, and the data directory. Every stage
except the last preserves the input schema, including any extra columns.

The first stage drops texts that are null, empty or contain no letters. The second drops rows with
a null id and deduplicates by id. A text with all its lines removed has no words and is dropped
during source mixing. Rows with a null language are only excluded from model training, and a null
source is treated as a separate source. Texts are never truncated, ties are broken by id, and empty
input produces an empty plan.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from tierwise.llm.corpus import refresh_char_counts
from tierwise.llm.jaccard_join import drop_near_duplicates
from tierwise.llm.language_id import filter_by_language_score
from tierwise.llm.line_dedup import drop_repeated_lines
from tierwise.llm.mixing import mix_documents
from tierwise.llm.queries import (
    MIX_BUDGET,
    MIX_MAX_PASSES,
    MIX_WEIGHTS,
    train_language_model,
    build_packing_plan,
)
from tierwise.llm.stages import run_stages
from tierwise.session import start_session
from tierwise.sources.storage import scratch_folder


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or a low-confidence language prediction."""
    return filter_by_language_score(docs, train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines repeated across documents and recompute ``n_chars``."""
    return refresh_char_counts(drop_repeated_lines(docs, with_counts=False))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target; repeated documents keep their ids."""
    return mix_documents(docs, MIX_WEIGHTS, MIX_BUDGET, MIX_MAX_PASSES)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the sequence packing plan for the tokens of every row, including repeated rows."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, writing a Parquet table after each stage.

    If ``output_dir`` is set, the tables are kept there and an interrupted run resumes after the
    last completed stage.
    """
    return run_stages(spark, STAGES, sf_dir, output_dir or scratch_folder(spark))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the table of each stage"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tierwise").setLevel(logging.INFO)
    run(start_session(args.local), args.data, args.output)


if __name__ == "__main__":
    main()
