"""Table-wide prefix sums in two passes, without a shuffle or a single-partition window."""

from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmouth.llm.arrays import SMALL_BATCH_CONF, counts_to_offsets
from goalmouth.session import settings
from goalmouth.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]


def map_with_positions(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: str, weight_col: str
) -> DataFrame:
    """Apply an Arrow ``transform`` and add ``position``, the exclusive prefix sum of ``weight_col``.

    Rows are ordered by partition, then by their order within the partition. The first pass
    materializes each row with its partition-local prefix sum, which also pins that order. The
    second adds the totals of all preceding partitions. Only those totals, one number per
    partition, are collected and broadcast.
    """

    def add_local_positions(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        running_total = 0
        for batch in transform(batches):
            offsets = running_total + counts_to_offsets(batch[weight_col].to_numpy())
            running_total = offsets[-1]
            batch = batch.append_column("part", pa.repeat(partition_id, batch.num_rows))
            yield batch.append_column("position", pa.array(offsets[:-1]))

    with settings(df.sparkSession, SMALL_BATCH_CONF):
        positions_df = materialize(
            df.mapInArrow(add_local_positions, f"{schema}, part long, position long")
        )
    partition_totals = dict(
        sorted(positions_df.groupBy("part").sum(weight_col).collect())
    )
    base_offsets = list(accumulate(partition_totals.values(), initial=0))[:-1]
    offsets_schema = pa.schema({"part": pa.int64(), "base": pa.int64()})
    offsets_df = df.sparkSession.createDataFrame(
        pa.table([list(partition_totals), base_offsets], schema=offsets_schema)
    )
    return (
        positions_df.join(F.broadcast(offsets_df), "part")
        .withColumn("position", F.col("base") + F.col("position"))
        .drop("part", "base")
    )
