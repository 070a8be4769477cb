"""Jobs that build and test models from the source tables in ``data_dir``."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from relaylens.kinds import ACTION_COLUMNS
from relaylens.loads.landing import land, source_table
from relaylens.models.jobs import content_engagement, user_activity
from relaylens.operators.joins import union_by_name
from relaylens.plans.build import inspect_published, publish, run_declared_tests
from relaylens.plans.clock import reading_on
from relaylens.plans.data_tests import measure_models, get_not_null_results
from relaylens.plans.declarations import (
    AcceptedValues,
    Declaration,
    NotNull,
    Relationships,
    Unique,
    declared_models,
)
from relaylens.plans.targets import PRODUCTION, Target
from relaylens.settings import DEFAULTS, Settings
from relaylens.sources.tables import DELIVERY, HISTORY, read_raw, table_path
from relaylens.storage.scratch import scratch_path

DECLARATIONS = (
    Declaration("zap_events", "amount_msats", "Amount paid", [NotNull()]),
    Declaration("latest_profiles", "username", "Shown name", [NotNull()]),
    Declaration("content_engagement", "note_id", "The note's id", [Unique()]),
    Declaration(
        "dedup_events",
        "kind",
        "Kind, as a number",
        [AcceptedValues(sorted(ACTION_COLUMNS))],
    ),
    Declaration(
        "follows",
        "followed_pubkey_hex",
        tests=[Relationships("latest_profiles", "pubkey_hex")],
    ),
)


def build_all_models(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: Target | None = None,
) -> DataFrame:
    """Publish and test all non-optional models and return their row counts. Defaults to production."""
    target = target or Target(PRODUCTION, scratch_path(spark, "warehouse"))
    publish(spark, table_path(data_dir, HISTORY), target, settings)
    return inspect_published(spark, target, settings=settings).models.drop(
        "tests_run", "tests_failed"
    )


def build_selected_models(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: Target | None = None,
    selection: Sequence[str] = ("user_activity", "content_engagement"),
) -> DataFrame:
    """Publish and test the selected models and return their test results. Defaults to staging."""
    target = target or Target("stage", scratch_path(spark, "warehouse"))
    publish(spark, table_path(data_dir, HISTORY), target, settings, selection)
    return inspect_published(spark, target, selection).models.drop("materialization")


def check_not_null(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count nulls in the key columns of the activity and engagement models without publishing them."""
    models = {
        "user_activity": user_activity(spark, data_dir, settings),
        "content_engagement": content_engagement(spark, data_dir, settings),
    }
    return get_not_null_results(measure_models(models))


def build_impersonation_models(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: Target | None = None,
) -> DataFrame:
    """Publish impersonator flags and upstream models using the configured thresholds, and return row counts."""
    target = target or Target(PRODUCTION, scratch_path(spark, "warehouse"))
    selection = ["+impersonator_flags"]
    publish(spark, table_path(data_dir, HISTORY), target, settings, selection)
    return inspect_published(spark, target, selection).models.drop(
        "tests_run", "tests_failed"
    )


def build_documented_models(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: Target | None = None,
    declarations: Sequence[Declaration] = DECLARATIONS,
) -> DataFrame:
    """Publish models with the declared column descriptions and return the results of the declared data tests."""
    target = target or Target(PRODUCTION, scratch_path(spark, "warehouse"))
    selection = declared_models(declarations)
    publish(
        spark,
        table_path(data_dir, HISTORY),
        target,
        settings,
        selection,
        declarations=declarations,
    )
    return run_declared_tests(spark, target, declarations)


def rolling_model_views(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: Target | None = None,
    days_later: int = 2,
) -> DataFrame:
    """Publish rolling views once and return their row counts today and after loading the later batch."""
    target = target or Target(PRODUCTION, scratch_path(spark, "warehouse"))
    source = source_table(spark, scratch_path(spark, "source"))
    snapshots = []
    later_date = settings.today + timedelta(days=days_later)
    for read_date, batch_name, selection in (
        (settings.today, HISTORY, None),
        (later_date, DELIVERY, ["flat_events"]),
    ):
        land(source, batch_name, read_raw(spark, data_dir, batch_name))
        rolling_settings = replace(settings, today=read_date, rolling=True)
        publish(spark, source.path, target, rolling_settings, selection)
        with reading_on(spark, target, read_date):
            model_stats_df = inspect_published(
                spark, target, settings=rolling_settings
            ).models
        snapshots.append(
            model_stats_df.select(
                lit(read_date).alias("read_date"), "model", "row_count"
            )
        )
    return union_by_name(*snapshots)
