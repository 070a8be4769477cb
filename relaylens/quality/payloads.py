"""Validation and profiling of event payloads."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaylens.entities import deduplicate_events
from relaylens.functions.documents import (
    expand_struct,
    field_types,
    extract_path_scalars,
)
from relaylens.functions.sql import identifier
from relaylens.functions.tags import tag_value, extract_tag_values
from relaylens.functions.zaps import request_fields
from relaylens.kinds import ZAP
from relaylens.operators.joins import lookup_join
from relaylens.sources.flatten import flatten
from relaylens.storage.files import PARQUET_OPTIONS
from relaylens.storage.scratch import materialize

# Rejection reason -> SQL condition. The first matching rule determines the reason.
REJECTION_RULES = {
    "bad_json": "NOT readable",
    "missing_id": "id IS NULL",
    "bad_kind": "kind IS NULL",
    "bad_created_at": "created_at IS NULL",
    "missing_author": "pubkey IS NULL AND npub IS NULL",
    "bad_tags": "tags IS NULL",
}


def with_rejection_reason(raw_df: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, null for valid rows, leaving the raw values unchanged."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in REJECTION_RULES.items()
    )
    return flatten(raw_df, body=["tags"]).selectExpr(
        "raw_payload AS payload",
        "arrived_at",
        "ingestion_date",
        f"CASE {when_clauses} END AS reason",
    )


def validate(raw_df: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Validate raw rows, write them to a new ``folder`` and return the accepted and quarantined rows.

    The ``verdict=accepted`` and ``verdict=quarantined`` partitions are written in a single pass, so
    each payload is parsed once and each row lands in exactly one partition.
    """
    validated_df = with_rejection_reason(raw_df).selectExpr(
        "*", "if(reason IS NULL, 'accepted', 'quarantined') AS verdict"
    )
    validated_df.write.options(**PARQUET_OPTIONS).partitionBy("verdict").parquet(folder)
    stored_df = raw_df.sparkSession.read.schema(validated_df.schema).parquet(folder)
    return (
        stored_df.filter("verdict = 'accepted'").drop("verdict", "reason"),
        stored_df.filter("verdict = 'quarantined'").drop("verdict"),
    )


def schema_drift(raw_df: DataFrame) -> DataFrame:
    """Return the count and share of parseable payloads by ingestion date, field and JSON type."""
    # Most payloads share a few schemas, so aggregate by schema before exploding into fields.
    schema_counts_df = materialize(
        raw_df.selectExpr("ingestion_date", f"{field_types('payload')} AS shape")
        .groupBy("ingestion_date", "shape")
        .count()
    ).filter("shape IS NOT NULL")
    daily_totals_df = schema_counts_df.groupBy("ingestion_date").agg(
        F.sum("count").alias("readable")
    )
    field_counts_df = (
        schema_counts_df.selectExpr("ingestion_date", "inline(shape)", "count")
        .groupBy("ingestion_date", "field", "json_type")
        .agg(F.sum("count").alias("row_count"))
    )
    return lookup_join(field_counts_df, daily_totals_df, "ingestion_date").selectExpr(
        "* EXCEPT (readable)", "row_count / readable AS share"
    )


def extract_scalars(raw_df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Extract scalar values from each raw payload. ``paths`` maps output columns to JSON paths."""
    return raw_df.selectExpr(expand_struct(extract_path_scalars("payload", paths)))


def extract_tags(
    sightings_df: DataFrame,
    first_match_tags: Mapping[str, tuple[str, int]],
    all_match_tags: Mapping[str, tuple[str, int]],
) -> DataFrame:
    """Extract values from the first matching tag, or from all matching tags, of each sighting.

    ``first_match_tags`` and ``all_match_tags`` map output columns to (tag name, index within the tag).
    """
    return sightings_df.selectExpr(
        "id",
        "kind",
        *(
            f"{tag_value('tags', *tag)} AS {identifier(column)}"
            for column, tag in first_match_tags.items()
        ),
        *(
            f"{extract_tag_values('tags', *tag)} AS {identifier(column)}"
            for column, tag in all_match_tags.items()
        ),
    )


def explode_tags(sightings_df: DataFrame) -> DataFrame:
    """Explode deduplicated events of all kinds into one row per tag. Non-array entries have a null ``tag``."""
    return (
        deduplicate_events(sightings_df, None, "tags")
        .selectExpr("id", "kind", "posexplode(tags) AS (tag_index, tag)")
        .selectExpr(
            "* EXCEPT (tag)",
            "get(tag, 0) AS tag_name",
            "get(tag, 1) AS tag_value",
            "tag",
        )
    )


def compare_parsed_amounts(sightings_df: DataFrame) -> DataFrame:
    """Parse each zap receipt's amount by position and by name, and flag whether the two ``agree``."""
    receipts_df = deduplicate_events(
        sightings_df, [ZAP], f"{request_fields('tags')} AS request"
    )
    return receipts_df.selectExpr(
        "id AS event_id",
        "request.msats_by_position",
        "request.msats_by_name",
        "request.msats_by_position <=> request.msats_by_name AS agree",
    )
