"""Impersonation risk classifier trained on moderator verdicts."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit

from relaylens.entities import actions, follow_edges, profiles
from relaylens.functions.sql import literal
from relaylens.identity.flags import with_value_frequencies
from relaylens.operators.joins import union_by_name
from relaylens.operators.ranking import latest_per_key
from relaylens.operators.training import repartition_for_training
from relaylens.settings import DEFAULTS, Settings
from relaylens.storage.scratch import materialize, materialize_with_metrics

_IMPERSONATION_FIELDS = ("folded_name", "description", "display_name", "picture")
_FEATURES = (
    "log1p(followers)",
    "log1p(followees)",
    "log1p(actions)",
    "log1p(least(age_days, 365))",
    "double((nip05 != '') IS TRUE)",
    *(f"ln(greatest({field}_frequency, 1))" for field in _IMPERSONATION_FIELDS),
    *(f"1 - coalesce({field}_follower_ratio, 1)" for field in _IMPERSONATION_FIELDS),
)
# Hold out a quarter of the labelled accounts, based on the last hex digit of the pubkey.
_SPLIT_EXPR = (
    "CASE WHEN label IS NULL THEN 'unlabeled'"
    " WHEN right(pubkey, 1) IN ('0', '1', '2', '3') THEN 'test' ELSE 'train' END AS split"
)


def _build_activity_features(events: DataFrame, settings: Settings) -> DataFrame:
    age_expr = f"datediff({literal(settings.today)}, created_date) AS age_days"
    activity = union_by_name(
        follow_edges(events).selectExpr(
            "stack(2, follower, 0, 1, followee, 1, 0) AS (pubkey, followers, followees)"
        ),
        actions(events, settings.today).selectExpr("pubkey", "1 AS actions", age_expr),
    )
    totals = (F.sum(name).alias(name) for name in ("followers", "followees", "actions"))
    return activity.groupBy("pubkey").agg(*totals, F.max("age_days").alias("age_days"))


def score_impersonation_risk(
    events: DataFrame, verdicts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each profile's latest verdict as ``label``, its ``split`` and a ``risk`` score from 0 to 1.

    Fits a logistic regression on the train split only. Features cover profile overlap with more
    followed accounts, follow counts, activity and account age. If the train split lacks either class,
    all profiles get the same score. ``events`` must include content and links, and should be materialized.
    """
    valid_verdicts = verdicts.filter(
        "is_impersonator IS NOT NULL AND pubkey IS NOT NULL"
    )
    labels = latest_per_key(valid_verdicts, ["pubkey"], ["reviewed_at", "review_id"])
    accounts, train_metrics = materialize_with_metrics(
        profiles(events)
        .join(_build_activity_features(events, settings), "pubkey", "left")
        .fillna(0)
        .join(labels.selectExpr("pubkey", "is_impersonator AS label"), "pubkey", "left")
        .selectExpr(
            "*",
            r"regexp_replace(lower(username), r'[^\p{L}\p{N}]', '') AS folded_name",
            _SPLIT_EXPR,
        ),
        size=expr("count_if(split = 'train')"),
        impersonators=expr("count_if(split = 'train' AND label)"),
    )
    if train_metrics["impersonators"] in (0, train_metrics["size"]):
        base_rate = (train_metrics["impersonators"] + 1) / (train_metrics["size"] + 2)
        return accounts.select("pubkey", "label", "split", lit(base_rate).alias("risk"))
    features = array_to_vector(array(*map(expr, _FEATURES))).alias("features")
    enriched = with_value_frequencies(accounts, _IMPERSONATION_FIELDS, "followers")
    examples = materialize(enriched.select("pubkey", "label", "split", features))
    train_examples = examples.filter("split = 'train'").withColumn(
        "label", col("label").cast("double")
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
        repartition_for_training(train_examples, ["pubkey"], train_metrics["size"])
    )
    risk = vector_to_array("probability")[1]
    return model.transform(examples).select(
        "pubkey", "label", "split", risk.alias("risk")
    )
