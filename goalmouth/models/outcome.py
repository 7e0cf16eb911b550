"""Predict home win, draw or away win from both teams' performance before the match day."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalmouth.functions.kickoff import epoch_day, day_start_epoch
from goalmouth.operators.joins import lookup_join
from goalmouth.sources.scratch import materialize, materialize_and_measure
from goalmouth.star.matches import by_side, filter_played, explode_team_results

OUTCOMES = ("home", "draw", "away")
PREDICT_FROM = date(2022, 1, 1)

# Number of zero-margin pseudo-matches that smooth each mean. xG is less noisy and needs fewer.
PRIOR_MATCHES = {"goal_margin": 8, "xg_margin": 3}

REGULARISATION = 1e-3


def _compute_prior_margins(matches: DataFrame) -> DataFrame:
    """Compute each team's smoothed mean margins over all previous days.

    Matches are pre-aggregated so that the window has one row per team and match day.
    """

    def signed_log1p(margin: Column) -> Column:
        """Log-scale a margin, preserving its sign, to limit the influence of lopsided results."""
        return F.signum(margin) * F.log1p(F.abs(margin))

    xg_margin = by_side("team_a_xg", "team_b_xg") - by_side("team_b_xg", "team_a_xg")
    margins = {
        "goal_margin": signed_log1p(F.expr("goals_for - goals_against")),
        "xg_margin": F.when(
            F.expr("team_a_xg > 0 AND team_b_xg > 0"), signed_log1p(xg_margin)
        ),
    }
    daily_totals = (
        explode_team_results(matches)
        .groupBy("team_id", "day")
        .agg(
            *[F.sum(margin).alias(f"{name}_sum") for name, margin in margins.items()],
            *[
                F.count(margin).alias(f"{name}_count")
                for name, margin in margins.items()
            ],
        )
    )
    window = (
        Window.partitionBy("team_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def sum_previous_days(column: str) -> Column:
        return F.zeroifnull(F.sum(column).over(window))

    means = [
        sum_previous_days(f"{name}_sum")
        / (sum_previous_days(f"{name}_count") + pseudo_count)
        for name, pseudo_count in PRIOR_MATCHES.items()
    ]
    return daily_totals.select("team_id", "day", F.array(*means).alias("standing"))


def build_match_features(matches: DataFrame) -> DataFrame:
    """Build each played match's ``label`` (outcome) and ``features`` (home minus away margins)."""
    played = materialize(
        filter_played(matches)
        .filter("date_unix IS NOT NULL")
        .select(
            *("match_id", "date_unix", epoch_day().alias("day"), "homeid", "awayid"),
            *("homegoalcount", "awaygoalcount", "team_a_xg", "team_b_xg"),
        )
    )
    margins = _compute_prior_margins(played)
    for side in ("home", "away"):
        played = lookup_join(
            played, margins.toDF(f"{side}id", "day", side), [f"{side}id", "day"]
        )
    return played.selectExpr(
        "match_id",
        "date_unix",
        "int(1 - sign(homegoalcount - awaygoalcount)) AS label",
        "zip_with(home, away, (h, a) -> h - a) AS features",
    )


def fit_outcome_model(train_df: DataFrame) -> LogisticRegressionModel:
    """Fit a multinomial logistic regression on match outcomes.

    One pseudo-observation with all-zero features is added per outcome as a prior. This keeps every
    probability above zero, and makes all three equally likely if the training set is empty.
    """
    prior = train_df.sparkSession.range(len(OUTCOMES), numPartitions=1).selectExpr(
        "int(id) AS label", f"array_repeat(0D, {len(PRIOR_MATCHES)}) AS features"
    )
    examples = train_df.select(*prior.columns).unionByName(prior)
    regression = LogisticRegression(
        family="multinomial", regParam=REGULARISATION, tol=1e-4
    )
    return regression.fit(
        examples.withColumn("features", array_to_vector(F.col("features")))
    )


def predict_outcomes(
    matches: DataFrame, predict_from: date = PREDICT_FROM
) -> DataFrame:
    """Train on matches before ``predict_from`` (UTC); predict outcome probabilities for the rest.

    ``p_baseline`` is the relative frequency of the match's actual outcome in the training set.
    """
    is_training = F.col("date_unix") < day_start_epoch(predict_from)
    features, class_counts = materialize_and_measure(
        build_match_features(matches),
        *[
            F.count_if(is_training & (F.col("label") == i)).alias(o)
            for i, o in enumerate(OUTCOMES)
        ],
    )
    model = fit_outcome_model(features.filter(is_training))
    weights = [count or 1 for count in class_counts.values()]
    class_priors = [weight / sum(weights) for weight in weights]

    test_df = features.filter(~is_training).withColumn(
        "features", array_to_vector(F.col("features"))
    )
    probabilities = vector_to_array(F.col("probability"))
    return model.transform(test_df).select(
        "match_id",
        F.lit(list(OUTCOMES))[F.col("label")].alias("actual"),
        *[probabilities[i].alias(f"p_{outcome}") for i, outcome in enumerate(OUTCOMES)],
        F.lit(class_priors)[F.col("label")].alias("p_baseline"),
    )


def compute_log_losses(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean log loss of the model and of the baseline."""
    p_actual = (
        "CASE actual WHEN 'home' THEN p_home WHEN 'draw' THEN p_draw ELSE p_away END"
    )
    return predictions.selectExpr(
        "count(*) AS predictions",
        f"-avg(ln({p_actual})) AS model_log_loss",
        "-avg(ln(p_baseline)) AS baseline_log_loss",
    )
