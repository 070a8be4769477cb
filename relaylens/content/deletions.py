"""Notes that their authors have asked relays to delete."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, explode, when

from relaylens.entities import deduplicate_events
from relaylens.functions.tags import extract_target_ids
from relaylens.kinds import DELETION, NOTE


def find_deleted_notes(sightings: DataFrame) -> DataFrame:
    """Return notes referenced by deletion requests, with the request count and earliest request time.

    The source is append-only, so deleted notes remain in it; anti-join on ``note_id`` to exclude them
    from rankings and feeds. Anyone can sign a request, so only those from the note's author count.
    """
    note_ids_expr = f"if(kind = {NOTE}, array(id), array_distinct({extract_target_ids('tags')})) AS note_ids"
    is_note = col("kind") == NOTE
    return (
        deduplicate_events(sightings, [NOTE, DELETION], note_ids_expr)
        .filter("pubkey IS NOT NULL")
        .withColumn("note_id", explode("note_ids"))
        .groupBy("note_id", col("pubkey").alias("author_pubkey"))
        .agg(
            bool_or(is_note).alias("is_authors_note"),
            F.min(when(is_note, col("created_at"))).alias("published_at"),
            F.min(when(~is_note, col("created_at"))).alias("requested_at"),
            count_if(~is_note).alias("request_count"),
        )
        .filter("is_authors_note AND request_count > 0")
        .drop("is_authors_note")
    )
