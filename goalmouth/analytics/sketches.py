"""Approximate aggregations that use fixed-size sketches to avoid large shuffles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from goalmouth.functions.goals import is_known_id
from goalmouth.functions.kickoff import month_label
from goalmouth.sources.tables import read_table, write_table
from goalmouth.star.matches import filter_completed

# 2 ** 14 HyperLogLog registers: at most 16 KB per month, with a standard error of 0.8%.
SKETCH_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

MONTHLY_SCORERS_SCHEMA = (
    StructType()
    .add("month", StringType())
    .add("goals", LongType())
    .add("sketch", BinaryType())
)


def write_monthly_scorer_sketches(goals: DataFrame, path: str) -> None:
    """Write the goal count and a HyperLogLog sketch of scorer ids for each UTC month."""
    monthly_sketches = (
        goals.filter(is_known_id("player_id") & F.col("date_unix").isNotNull())
        .groupBy(month_label().alias("month"))
        .agg(
            F.count("*").alias("goals"),
            F.hll_sketch_agg("player_id", SKETCH_PRECISION).alias("sketch"),
        )
    )
    write_table(monthly_sketches, path, "overwrite")


def estimate_distinct_scorers(spark: SparkSession, path: str) -> DataFrame:
    """Return goal counts and approximate distinct scorers per month, per year and overall.

    Only the stored sketches are read.
    """
    return (
        read_table(spark, path, MONTHLY_SCORERS_SCHEMA)
        .selectExpr(
            "*",
            "explode(array(month, substring_index(month, '-', 1), 'all')) AS period",
        )
        .groupBy("period")
        .agg(
            F.sum("goals").alias("goals"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("scorers"),
        )
    )


def match_quantiles(matches: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 of attendance and xG, per competition and overall.

    The overall rows have a null ``competition_id``.
    """
    measures = (
        filter_completed(matches)
        .filter("competition_id IS NOT NULL")
        .selectExpr(
            "competition_id",
            """stack(3,
                'attendance', if(attendance >= 0, double(attendance), NULL),
                'xg', if(team_a_xg > 0, team_a_xg, NULL),
                'xg', if(team_b_xg > 0, team_b_xg, NULL)
            ) AS (measure, value)""",
        )
        .filter("value IS NOT NULL")
    )
    group_keys = ["competition_id", "measure"]
    return (
        measures.groupingSets([group_keys, ["measure"]], *group_keys)
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("value", [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias("p"),
        )
        .selectExpr(*group_keys, "n", "p[0] AS p10", "p[1] AS p50", "p[2] AS p90")
    )
