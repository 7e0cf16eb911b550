"""Incrementally load matches into the star schema as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from goalmouth.plans.load import append_batches, append_matches
from goalmouth.sources.landing import parse_files, stream_files
from goalmouth.star.matches import get_first_delivered_matches, clear_lineage
from goalmouth.star.store import StarStore
from goalmouth.streaming.runner import start


def start_incremental_load(
    match_docs: DataFrame, store: StarStore, every: str | None = None
) -> StreamingQuery:
    """Append new matches from a stream of documents to ``matches``, ``time`` and ``goals``.

    The stored tables are the only state. Late-arriving matches are never dropped, and replaying
    input after a failure is idempotent.
    """
    return start(
        match_docs,
        lambda batch_df, _: append_batches(store, batch_df),
        store.root,
        every,
    )


def start_folder_load(
    store: StarStore, landing_dir: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally load match files from a landing directory, treating each day as a batch."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        matches = get_first_delivered_matches(
            batch_df.withColumnRenamed("file_id", "record_id")
        )
        append_matches(store, clear_lineage(matches, "record_id", "batch_date"))

    files = stream_files(store.spark, landing_dir, "matches")
    return start(parse_files(files, "matches"), process_batch, store.root, every)
