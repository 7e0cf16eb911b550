"""A Parquet table written incrementally by a streaming job, one partition per micro-batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from goalmouth.operators.joins import filter_by_keys, key_range_filter
from goalmouth.operators.versions import first_per_key
from goalmouth.sources.filesystem import Folder
from goalmouth.sources.tables import create_empty_df, read_table, write_table

BATCH_COLUMN = "micro_batch"
BATCHES_PER_GENERATION = 100

_READY_MARKER = "_ready"


class BatchTable:
    """A merge-on-read table with upserts by ``keys``, where the latest micro-batch takes precedence.

    Each micro-batch writes only changed rows. Retries are idempotent: a micro-batch reads only
    earlier batches and overwrites its own partition, so nothing is counted twice.

    To limit the directories scanned per read, partitions are grouped into numbered generations of
    100. A full generation is compacted into one partition in the next tier and is no longer read.
    A row is rewritten once per tier, or three times in a million micro-batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: str, keys: Sequence[str]
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = StructType.fromDDL(f"{columns}, {BATCH_COLUMN} long")
        self.columns = self.schema.names[:-1]

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write one micro-batch and return its rows read back from storage."""
        generation = self._generation(0, batch_id)
        if batch_id % BATCHES_PER_GENERATION == 0 and not generation.has(_READY_MARKER):
            self._merge_full_generations(batch_id)
            generation.write_note(_READY_MARKER)
        partition_path = f"{generation.path}/{BATCH_COLUMN}={batch_id}"
        write_table(
            df.select(*self.columns), partition_path, "overwrite", order=self.keys
        )
        return self.spark.read.schema(self.schema[:-1]).parquet(partition_path)

    def history(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the stored rows, which may include superseded versions.

        ``before`` is an exclusive upper bound on the batch ID. ``among`` restricts the result to the
        keys it contains. Files are sorted, so only its range of the first key column is scanned.
        """
        df = self._rows_before(
            self._end_of_latest_generation() if before is None else before
        )
        if among is None or before == 0:
            return df
        join_keys = [key for key in self.keys if key in among.columns]
        return filter_by_keys(
            df.filter(key_range_filter(among, self.keys[0])), among, join_keys
        )

    def current(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key, using the same filters as ``history``."""
        return self._latest(self.history(before, among))

    def _latest(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.keys, [f"{BATCH_COLUMN} DESC"]).drop(BATCH_COLUMN)

    def _merge_full_generations(self, batch_id: int) -> None:
        tier, last_batch_id = 0, batch_id - 1
        while batch_id > 0 and batch_id % _batches_per_generation(tier) == 0:
            compacted_df = self._latest(
                self._read(tier, last_batch_id)
            ).repartitionByRange(*self.keys)
            tier += 1
            partition_path = f"{self._generation(tier, last_batch_id).path}/{BATCH_COLUMN}={last_batch_id}"
            write_table(compacted_df, partition_path, "overwrite", order=self.keys)

    def _rows_before(self, end: int) -> DataFrame:
        """Union rows before batch ``end`` across tiers, where higher tiers supply older batches."""
        df = create_empty_df(self.spark, self.schema)
        tier = 0
        last_batch_id = end - 1
        while end > 0:
            first_batch_id = last_batch_id - last_batch_id % _batches_per_generation(
                tier
            )
            if first_batch_id < end:
                df = df.unionByName(
                    self._read(tier, last_batch_id).filter(F.col(BATCH_COLUMN) < end)
                )
            tier, end = tier + 1, first_batch_id
        return df

    def _read(self, tier: int, batch_id: int) -> DataFrame:
        return read_table(
            self.spark, self._generation(tier, batch_id).path, self.schema
        )

    def _generation(self, tier: int, batch_id: int) -> Folder:
        tier_path = f"{self.path}/tier-{tier}" if tier else self.path
        return Folder(
            self.spark, f"{tier_path}/{batch_id // _batches_per_generation(tier):08d}"
        )

    def _end_of_latest_generation(self) -> int:
        names = reversed(Folder(self.spark, self.path).names())
        ready_names = (
            name
            for name in names
            if Folder(self.spark, f"{self.path}/{name}").has(_READY_MARKER)
        )
        return (int(next(ready_names, 0)) + 1) * BATCHES_PER_GENERATION


def _batches_per_generation(tier: int) -> int:
    """Return the number of micro-batches covered by one generation of the given tier."""
    return BATCHES_PER_GENERATION ** (tier + 1)
