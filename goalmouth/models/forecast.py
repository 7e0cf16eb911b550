"""Forecast a player's goal involvements (goals plus assists) in a season from minutes played.

The count is modelled as Poisson, with a mean of minutes times a global rate times one factor each
for position, club and player. The factors are fitted in that order by empirical Bayes: each is the
ratio of actual to expected involvements, with stronger shrinkage towards 1 for smaller samples.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmouth.operators.joins import lookup_join
from goalmouth.sources.scratch import materialize_and_measure

FORECAST_SEASON = "2021/2022"
FACTORS = ("position", "club_team_id", "player_id")


def forecast_involvements(
    season_totals: DataFrame, season: str = FORECAST_SEASON
) -> DataFrame:
    """Train on earlier seasons and predict each player's involvements in ``season``.

    ``season_totals`` is the output of ``compute_season_totals``. The ``baseline`` column is the
    prediction from the global rate alone.
    """
    is_training = F.col("season") < season
    df, train_totals = materialize_and_measure(
        season_totals.filter(F.col("season") <= season).selectExpr(
            *FACTORS, "competition_id", "season", "minutes", "involvements AS actual"
        ),
        *[
            F.sum(F.when(is_training, F.col(name))).alias(name)
            for name in ("actual", "minutes")
        ],
    )
    rate = (
        train_totals["actual"] / train_totals["minutes"]
        if train_totals["minutes"]
        else 0.0
    )
    df = df.withColumns(
        dict.fromkeys(("baseline", "predicted"), F.col("minutes") * rate)
    )
    for key in FACTORS:
        factors = _fit_factor(df.filter(is_training), key)
        df = (
            lookup_join(df, factors, [key], spread_nulls_by="player_id")
            .withColumn("predicted", F.expr("predicted * coalesce(factor, 1)"))
            .drop("factor")
        )
    return df.filter(~is_training).select(
        "player_id", "competition_id", "minutes", "actual", "predicted", "baseline"
    )


def _fit_factor(train_df: DataFrame, key: str) -> DataFrame:
    """Return each key's posterior mean factor, using a method-of-moments gamma prior."""
    overdispersion = "(pow(actual - expected, 2) - actual) / expected"
    totals, stats = materialize_and_measure(
        train_df.filter(F.col(key).isNotNull() & (F.col("predicted") > 0))
        .groupBy(key)
        .agg(F.sum("actual").alias("actual"), F.sum("predicted").alias("expected")),
        F.expr(f"sum({overdispersion}) / sum(expected) AS variance"),
    )
    # Without overdispersion the estimate is zero or negative; clamping it gives a factor of 1.
    variance = max(stats["variance"] or 0.0, 0.0)
    factor = (F.col("actual") * variance + 1) / (F.col("expected") * variance + 1)
    return totals.select(key, factor.alias("factor"))


def compute_mean_squared_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean squared error of the model and of the baseline."""
    return predictions.selectExpr(
        "count(*) AS predictions",
        "avg(pow(predicted - actual, 2)) AS model_squared_error",
        "avg(pow(baseline - actual, 2)) AS baseline_squared_error",
    )
