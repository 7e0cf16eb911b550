"""Running totals over matches, where a higher-precedence match version replaces the previous one.

Streaming aggregations cannot retract input, but a corrected match must retract its previous
contribution, however old. Each job therefore keeps a ledger of the version applied for each match,
and each micro-batch applies the delta to the totals.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from goalmouth.functions.goals import is_known_id
from goalmouth.functions.kickoff import MICROS_PER_SECOND, SECONDS_PER_WEEK, week_start
from goalmouth.operators.versions import first_per_key
from goalmouth.session import run_concurrently
from goalmouth.sources.scratch import temporary_table
from goalmouth.star.matches import filter_completed, build_match_versions
from goalmouth.streaming.batch_table import BatchTable
from goalmouth.streaming.runner import start

LATE_AFTER_SECONDS = SECONDS_PER_WEEK


@dataclass(frozen=True)
class RunningTotals:
    """Definition of an incremental aggregation grouped by ``keys``.

    ``versions`` maps match documents to ledger rows; only the row with the highest ``precedence``
    per ``match_id`` is counted. ``shares`` maps ledger rows to the grouping keys and measures they
    contribute.
    """

    ledger_columns: str
    versions: Callable[[DataFrame], DataFrame]
    total_columns: str
    keys: Sequence[str]
    shares: Callable[[DataFrame], DataFrame]

    def start(
        self, match_docs: DataFrame, folder: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that maintains the totals under ``folder``. Input may be out of order."""
        spark = match_docs.sparkSession
        ledger = BatchTable(
            spark, f"{folder}/ledger", self.ledger_columns, ["match_id"]
        )
        totals = self._totals(spark, folder)
        measures = [name for name in totals.columns if name not in self.keys]

        def sum_by_key(df: DataFrame) -> DataFrame:
            return df.groupBy(*self.keys).agg(
                *[F.sum(name).alias(name) for name in measures]
            )

        def process_batch(versions: DataFrame, batch_id: int) -> None:
            incoming = first_per_key(versions, ["match_id"], ["precedence DESC"])
            existing = ledger.current(
                batch_id, among=versions.select("match_id").distinct()
            )
            existing = existing.select(
                "match_id", F.struct(*ledger.columns).alias("counted")
            )
            upsert_condition = "counted IS NULL OR precedence > counted.precedence"
            joined = incoming.join(existing, "match_id", "left")
            with temporary_table(joined.filter(upsert_condition)) as upserts:
                writers = (ledger.write, update_totals)
                run_concurrently(
                    spark, [partial(write, batch_id, upserts) for write in writers]
                )

        def update_totals(batch_id: int, upserts: DataFrame) -> None:
            retractions = self.shares(
                upserts.filter("counted IS NOT NULL").select("counted.*")
            )
            retractions = retractions.withColumns(
                {name: -F.col(name) for name in measures}
            )
            with temporary_table(
                sum_by_key(self.shares(upserts).unionByName(retractions))
            ) as deltas:
                previous_totals = totals.current(batch_id, among=deltas)
                totals.write(batch_id, sum_by_key(deltas.unionByName(previous_totals)))

        return start(
            self.versions(match_docs).select(*ledger.columns),
            process_batch,
            folder,
            trigger_interval,
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return the current totals, excluding keys whose contributions were fully retracted."""
        totals = self._totals(spark, folder)
        measures = [name for name in totals.columns if name not in self.keys]
        return totals.current().filter(" OR ".join(f"{name} <> 0" for name in measures))

    def _totals(self, spark: SparkSession, folder: str) -> BatchTable:
        return BatchTable(spark, f"{folder}/totals", self.total_columns, self.keys)


def _versions_by_download_order(match_docs: DataFrame) -> DataFrame:
    return build_match_versions(match_docs).withColumn("precedence", F.col("record_id"))


def _explode_player_credits(versions: DataFrame) -> DataFrame:
    return (
        versions.selectExpr(
            "competition_id",
            "size(goal_scorers) AS listed",
            "posexplode(concat(goal_scorers, goal_assisters)) AS (slot, player_id)",
        )
        .filter(is_known_id("player_id"))
        .selectExpr(
            "competition_id",
            "player_id",
            "if(slot < listed, 1, 0) AS goals",
            "if(slot < listed, 0, 1) AS assists",
            "1 AS involvements",
        )
    )


# Goals and assists per player and competition, using the latest download of each match.
GOAL_INVOLVEMENT = RunningTotals(
    ledger_columns="""match_id long, precedence long, competition_id long,
        goal_scorers array<long>, goal_assisters array<long>""",
    versions=_versions_by_download_order,
    total_columns="""competition_id long, player_id long,
        goals long, assists long, involvements long""",
    keys=("competition_id", "player_id"),
    shares=_explode_player_credits,
)


def _results_by_earliest_arrival(match_docs: DataFrame) -> DataFrame:
    landed_micros = F.unix_micros("landed_at")
    results = filter_completed(match_docs).filter(
        "id IS NOT NULL AND date_unix IS NOT NULL"
    )
    return results.select(
        F.col("id").alias("match_id"),
        F.array(F.bitwise_not(landed_micros), F.bitwise_not("record_id")).alias(
            "precedence"
        ),
        "competition_id",
        week_start().alias("week_start"),
        F.greatest("totalgoalcount", F.lit(0)).alias("goals"),
        (
            landed_micros
            > (F.col("date_unix") + LATE_AFTER_SECONDS) * MICROS_PER_SECOND
        ).alias("late"),
    )


def _weekly_counts(versions: DataFrame) -> DataFrame:
    return versions.selectExpr(
        "competition_id",
        "week_start",
        "if(late, 0, 1) AS matches",
        "if(late, 0, goals) AS goals",
        "if(late, 1, 0) AS late_matches",
    )


# Matches and goals per competition and kickoff week, using the first result to arrive for each
# match. Results arriving more than a week after kickoff are counted separately, not dropped.
WEEKLY_GOALS = RunningTotals(
    ledger_columns="""match_id long, precedence array<long>, competition_id long,
        week_start date, goals long, late boolean""",
    versions=_results_by_earliest_arrival,
    total_columns="""competition_id long, week_start date,
        matches long, goals long, late_matches long""",
    keys=("competition_id", "week_start"),
    shares=_weekly_counts,
)
