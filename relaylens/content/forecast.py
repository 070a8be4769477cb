"""Forecast a note's first-day engagement from its first hour."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log1p,
)

from relaylens.content.notes import get_content_events, get_note_engagements
from relaylens.content.performance import NOTE_TRAITS, TRAIT_COLUMNS
from relaylens.functions.times import elapsed_intervals, utc_day_start
from relaylens.kinds import NOTE, REPOST
from relaylens.operators.joins import lookup_join
from relaylens.settings import DEFAULTS, Settings
from relaylens.storage.scratch import materialize, materialize_with_metrics

# Predicate for each engagement count, based on whole minutes since the note was created.
_COUNT_CONDITIONS = {
    "first_hour_count": "minutes < 60",
    "second_half_hour_count": "minutes BETWEEN 30 AND 59",
    "first_hour_reposts": f"minutes < 60 AND kind = {REPOST}",
    "later_count": "minutes BETWEEN 60 AND 1439",
}
_FEATURES = (
    "ln(1 + first_hour_count)",
    # One early reaction is a much weaker signal than several, so let the slope change at 1 and at 3.
    "ln(greatest(first_hour_count, 1))",
    "ln(greatest(first_hour_count, 3))",
    "ln(1 + second_half_hour_count)",
    "ln(1 + first_hour_reposts)",
    "author_record",
    *(f"double({trait})" for trait in NOTE_TRAITS),
)
# Weight of the prior, in notes, when smoothing an author's mean label towards the global mean.
_PRIOR_NOTES = 5


def _build_labeled_notes(sightings: DataFrame) -> DataFrame:
    events = materialize(get_content_events(sightings, *TRAIT_COLUMNS))
    counts = (
        get_note_engagements(events)
        .selectExpr(
            "target AS note_id",
            "kind",
            f"{elapsed_intervals('published_at', 'created_at', 60)} AS minutes",
        )
        .groupBy("note_id")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in _COUNT_CONDITIONS.items()
            )
        )
    )
    notes = events.filter(f"kind = {NOTE}").selectExpr(
        "id AS note_id", "pubkey", "created_at", *NOTE_TRAITS
    )
    return (
        notes.join(counts, "note_id", "left")
        .fillna(0)
        .selectExpr("*", "ln(1 + later_count) AS label")
    )


def forecast_first_day(
    sightings: DataFrame, settings: Settings = DEFAULTS, lookback_days: int = 2
) -> DataFrame:
    """Predict engagement in hours 2 to 24 for notes created since ``lookback_days`` days ago.

    Fits a log-scale ridge regression on notes whose first day ended before the forecast period.
    Features cover a note's first hour, its attributes and its author's engagement in the training
    period, so no data from after a note's first hour leaks into its forecast.
    """
    is_train = f"created_at < {utc_day_start(settings.days_ago(lookback_days + 1))}"
    notes, label_stats = materialize_with_metrics(
        _build_labeled_notes(sightings),
        mean=expr(f"coalesce(avg(if({is_train}, label, NULL)), 0)"),
        lowest=expr(f"coalesce(min(if({is_train}, label, NULL)), 0)"),
        highest=expr(f"coalesce(max(if({is_train}, label, NULL)), 0)"),
    )
    author_stats = (
        notes.filter(f"{is_train} AND pubkey IS NOT NULL")
        .groupBy("pubkey")
        .agg(F.sum("label").alias("earned"), count("*").alias("written"))
    )
    # Leave-one-out target encoding: exclude a training note from its author's mean to avoid label leakage.
    in_author_stats = f"int({is_train} AND written IS NOT NULL)"
    author_mean_expr = (
        f"(coalesce(earned, 0) - {in_author_stats} * label + {_PRIOR_NOTES * label_stats['mean']!r}D)"
        f" / (coalesce(written, 0) - {in_author_stats} + {_PRIOR_NOTES})"
    )
    examples = (
        lookup_join(notes, author_stats, "pubkey")
        .withColumn("author_record", expr(author_mean_expr))
        .withColumn("features", array_to_vector(array(*map(expr, _FEATURES))))
    )
    recent_notes = examples.filter(
        f"created_at >= {utc_day_start(settings.days_ago(lookback_days))}"
    )
    if label_stats["lowest"] < label_stats["highest"]:
        predictions = (
            LinearRegression(regParam=0.001)
            .fit(examples.filter(is_train))
            .transform(recent_notes)
        )
    else:
        predictions = recent_notes.withColumn("prediction", lit(label_stats["mean"]))
    # Cap predictions at the larger of the maximum training label and 23 hours at the first-hour rate.
    upper_bound = greatest(
        lit(label_stats["highest"]), log1p(23 * col("first_hour_count"))
    )
    forecast = expm1(least(greatest("prediction", lit(0.0)), upper_bound))
    return predictions.select(
        "note_id", "first_hour_count", "later_count", forecast.alias("predicted_count")
    )
