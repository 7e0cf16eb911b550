"""Pipeline that turns raw documents into packed training sequences using ``goalmouth.llm``.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last return rows from their input and preserve its schema, regardless of column names.
Every stage drops rows with a null id, treats null text as empty, and returns no rows for empty
input.
"""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from goalmouth.llm.corpus import is_held_out
from goalmouth.llm.exact_dedup import drop_exact_duplicates
from goalmouth.llm.language import drop_unidentified, fit_language_model
from goalmouth.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from goalmouth.llm.packing import assemble_sequences, pack_documents, with_checksums
from goalmouth.llm.resuming import run_with_checkpoints
from goalmouth.llm.simhash import drop_near_duplicates
from goalmouth.session import build_session
from goalmouth.sources.filesystem import Folder
from goalmouth.sources.scratch import materialize, create_scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose top language score is below 0.5."""
    return drop_unidentified(docs, fit_language_model(docs.filter(~is_held_out())))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, including duplicate rows, keeping one row with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per SimHash cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to 3x) documents to match cyclic source weights of 1, 2, 3."""
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return chunks with ids and sequence positions."""
    return with_checksums(pack_documents(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_distinct_texts),
    ("simhash_dedup", keep_one_of_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents.parquet``. Each result is stored as Parquet and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Filter, deduplicate, mix and pack a corpus, and write its training sequences."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus", help="folder that holds documents.parquet")
    parser.add_argument("sequences", help="new Parquet folder for the result")
    parser.add_argument(
        "--work", help="folder that keeps finished stages for the next attempt"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("goalmouth").setLevel(logging.INFO)

    spark = spark or build_session()
    if not Folder(spark, args.corpus).has("documents.parquet"):
        parser.error(f"no documents.parquet in {args.corpus}")
    if Folder(spark, args.sequences).exists():
        parser.error(f"{args.sequences} exists already")
    chunks = run_with_checkpoints(
        spark, STAGES, args.corpus, args.work or create_scratch_folder(spark, "stages")
    )
    assemble_sequences(chunks).write.parquet(args.sequences)


if __name__ == "__main__":
    main()
