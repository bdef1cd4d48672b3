"""Player dropout (churn) prediction."""

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderworks.functions.times import to_micros, utc_day
from ladderworks.ingest.updates import deduplicate_updates, filter_named_updates
from ladderworks.models.features import in_test_fold
from ladderworks.models.moments import weighted_sum
from ladderworks.session import materialize

HORIZON = timedelta(days=7)
FEATURES = (
    "log_active_days",
    "log_updates",
    "days_since_last",
    "days_since_first",
    "recent_activity",
)


def _build_activity_features(updates: DataFrame, horizon: timedelta) -> DataFrame:
    """Build pre-cutoff activity features and the dropout label for each player seen by the cutoff."""
    named_updates = filter_named_updates(updates)
    cutoff = (
        named_updates.agg(F.max(F.unix_micros("received_at"))).first()[0] or 0
    ) - to_micros(horizon)
    age_days = (cutoff - F.unix_micros("received_at")) / to_micros(timedelta(days=1))
    # Updates after the cutoff are grouped under a null day, so they affect only the label, not the features.
    daily_activity = (
        deduplicate_updates(named_updates, "player", "received_at")
        .groupBy("player", F.when(age_days >= 0, utc_day("received_at")).alias("day"))
        .agg(F.count("*").alias("updates"), F.min(age_days).alias("age"))
    )
    pre_cutoff_updates, pre_cutoff_age = (
        F.when(F.isnotnull("day"), F.col(name)) for name in ("updates", "age")
    )
    players = daily_activity.groupBy("player").agg(
        F.count("day").alias("active_days"),
        F.every(F.isnotnull("day")).alias("dropped_out"),
        F.log1p(F.count("day")).alias("log_active_days"),
        F.log1p(F.sum(pre_cutoff_updates)).alias("log_updates"),
        F.min(pre_cutoff_age).alias("days_since_last"),
        F.max(pre_cutoff_age).alias("days_since_first"),
        F.log1p(F.sum(F.exp(-pre_cutoff_age / (horizon / timedelta(days=1))))).alias(
            "recent_activity"
        ),
    )
    return players.filter(F.col("active_days") > 0)


def _fit_dropout_probability(training: DataFrame) -> Column:
    num_players, num_dropouts = training.agg(
        F.count("*"), F.count_if("dropped_out")
    ).first()
    if num_dropouts in (0, num_players):
        return F.lit((num_dropouts + 1) / (num_players + 2))
    labelled = training.select(
        F.col("dropped_out").cast("double").alias("label"), *FEATURES
    )
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        labelled
    )
    model = LogisticRegression(regParam=0.02, tol=1e-4).fit(vectors)
    return 1 / (
        1
        + F.exp(
            -(weighted_sum(FEATURES, model.coefficients.toArray()) + model.intercept)
        )
    )


def forecast_dropouts(updates: DataFrame, horizon: timedelta = HORIZON) -> DataFrame:
    """Predict each player's probability of sending no updates in the log's final ``horizon`` from earlier activity.

    Fits a logistic regression on the frequency, regularity and recency of activity. 20% of players are excluded
    from training and marked ``held_out``.
    """
    players = materialize(
        _build_activity_features(updates, horizon).withColumn(
            "held_out", in_test_fold()
        )
    )
    probability = _fit_dropout_probability(players.filter(~F.col("held_out")))
    return players.select(
        "player",
        "active_days",
        "dropped_out",
        "held_out",
        probability.alias("dropout_chance"),
    )
