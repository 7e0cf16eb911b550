"""Select match record versions and repartition them by kickoff month in a single shuffle.

Versions are selected per match, but the store is partitioned by month. Selection therefore uses only
the key columns, and full records are shuffled once, directly to the task that writes them.
"""

from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalmouth.star.store import month_partition

# Sorting this many match records takes about 50 MB.
RECORDS_PER_TASK = 100_000


def get_version_keys(records: DataFrame) -> list[str]:
    """Return the columns that identify a match version and determine its month."""
    names = ("match_id", "record_id", "record_no", "batch_date", "date_unix")
    return [name for name in names if name in records.columns]


def repartition_by_month(
    versions: DataFrame, selected: DataFrame, records_per_task: int = RECORDS_PER_TASK
) -> DataFrame:
    """Return one row of ``versions`` per row of ``selected``, matched on ``get_version_keys``.

    Non-key columns of ``selected`` are added to the result. Each partition holds a single month,
    and large months are split into partitions of at most roughly ``records_per_task`` records.
    """
    keys = get_version_keys(versions)
    extra_cols = [name for name in selected.columns if name not in keys]
    num_partitions, partition_id = _assign_month_partitions(versions, records_per_task)
    # A join would shuffle on all keys and mix months, so sort each selected key before its record.
    selected_first = Window.partitionBy(*keys, "_task").orderBy(
        F.desc_nulls_last("_chosen")
    )
    return (
        versions.unionByName(
            selected.withColumn("_chosen", F.lit(True)), allowMissingColumns=True
        )
        .withColumn("_task", partition_id)
        .repartitionById(num_partitions, "_task")
        .withColumns(
            {
                name: F.lag(name).over(selected_first)
                for name in ["_chosen", *extra_cols]
            }
        )
        .filter("_chosen")
        .drop("_chosen", "_task")
    )


def _assign_month_partitions(
    versions: DataFrame, records_per_task: int
) -> tuple[int, Column]:
    """Return the number of partitions needed and an expression for each record's partition ID."""
    row_counts = dict(versions.groupBy(month_partition()).count().collect())
    if not row_counts:
        return 1, F.lit(0)
    partition_counts = [ceil(count / records_per_task) for count in row_counts.values()]
    *offsets, num_partitions = accumulate(partition_counts, initial=0)
    offset, partitions_in_month = (
        F.map_from_arrays(F.lit(list(row_counts)), F.lit(values))[month_partition()]
        for values in (offsets, partition_counts)
    )
    return num_partitions, offset + F.pmod(
        F.hash(*get_version_keys(versions)), partitions_in_month
    )
