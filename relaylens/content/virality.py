"""Viral note detection based on engagement velocity and share of total engagement."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, spark_partition_id

from relaylens.content.notes import get_content_events, get_note_engagements
from relaylens.functions.sql import is_in
from relaylens.functions.tags import extract_target_ids
from relaylens.functions.times import elapsed_intervals
from relaylens.kinds import ENGAGEMENT_COLUMNS
from relaylens.operators.sequences import minute_bucket
from relaylens.storage.scratch import materialize

_SKETCH_MERGE_PARTITIONS = 256


def engagement_velocity(sightings: DataFrame) -> DataFrame:
    """Compute each note's total, first-hour, first-day and peak engagement since publication.

    The peak is the maximum count in any sliding 60-minute window. It is computed with a sweep line:
    each engagement emits +1 at its timestamp and -1 an hour later, and the peak is the maximum
    running sum. The sum is computed within each minute and then across minutes, so that a viral
    note does not skew a single task.
    """
    engagements = get_note_engagements(
        materialize(get_content_events(sightings))
    ).filter("created_at >= published_at")
    note_keys = ["note_id", "published_at"]
    deltas = (
        engagements.selectExpr(
            "target AS note_id",
            "published_at",
            "stack(2, created_at, 1, created_at + INTERVAL 1 HOUR, -1) AS (instant, step)",
        )
        .groupBy(*note_keys, "instant")
        .agg(F.sum("step").alias("step"), expr("count_if(step = 1) AS engaged"))
        .selectExpr(
            "*",
            f"{minute_bucket('instant')} AS minute",
            f"{elapsed_intervals('published_at', 'instant', 3600)} AS hours",
        )
    )
    running_sum_in_minute = F.sum("step").over(
        Window.partitionBy(*note_keys, "minute").orderBy("instant")
    )
    minute_stats = (
        deltas.withColumn("level", running_sum_in_minute)
        .groupBy(*note_keys, "minute")
        .agg(
            F.sum("step").alias("step"),
            F.max("level").alias("rise"),
            F.sum("engaged").alias("engaged"),
            expr("min(if(engaged > 0, instant, NULL)) AS earliest"),
            expr("sum(if(hours < 1, engaged, 0)) AS in_first_hour"),
            expr("sum(if(hours < 24, engaged, 0)) AS in_first_day"),
        )
    )
    sum_before_minute = F.sum("step").over(
        Window.partitionBy(*note_keys).orderBy("minute")
    ) - col("step")
    return (
        minute_stats.withColumn("peak", sum_before_minute + col("rise"))
        .groupBy(*note_keys)
        .agg(
            F.sum("engaged").alias("engagement_count"),
            F.min("earliest").alias("first_engaged_at"),
            F.sum("in_first_hour").alias("first_hour_count"),
            F.sum("in_first_day").alias("first_day_count"),
            F.max("peak").alias("peak_hour_count"),
        )
    )


def find_heavy_hitters(sightings: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find targets referenced by at least ``1 / inverse_support`` of all ``e`` tags.

    Uses a frequent-items sketch: one pass in bounded memory, without shuffling target rows.
    Estimates are upper bounds, so there are no false negatives, and they overcount by less than half
    the threshold. Per-task sketches are merged in two stages so that no single task merges them all.
    """
    # The sketch overcounts by at most 3.5 / max_items_tracked of the total.
    max_items_tracked = 10 * inverse_support
    targets = sightings.filter(is_in("kind", ENGAGEMENT_COLUMNS)).selectExpr(
        f"explode({extract_target_ids('tags')}) AS target"
    )
    merge_bucket = pmod(spark_partition_id(), lit(_SKETCH_MERGE_PARTITIONS))
    sketch = (
        targets.withColumn("merger", merge_bucket)
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(target, {max_items_tracked}) AS sketch"),
            count("*").alias("n"),
        )
        # Group by a constant so empty partitions emit nothing. Spark cannot combine an empty sketch.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("n").alias("total"),
        )
    )
    return (
        sketch.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {2 * inverse_support}))", "total"
        )
        .filter(f"count * {inverse_support:d} >= total")
        .toDF("target_id", "estimated_references", "total_references")
    )
