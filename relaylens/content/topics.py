"""Topic modeling of note text.

The model is a mixture of multinomials: each note has one topic, which suits short texts better
than a mixed-membership model. It is fitted by classification EM: starting from arbitrary topic
assignments, a naive Bayes classifier is repeatedly trained on all notes and used to relabel them.
Each iteration increases the likelihood, which guarantees convergence. Topics that end up with no
notes are dropped.
"""

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    log,
    log10,
    pmod,
    struct,
    unwrap_udt,
    xxhash64,
    zip_with,
)

from relaylens.content.notes import get_content_events
from relaylens.entities import filter_created_until, engagements
from relaylens.functions.sql import kind_weight
from relaylens.functions.tags import extract_hashtags
from relaylens.kinds import NOTE
from relaylens.operators.joins import lookup_join, union_by_name
from relaylens.operators.ranking import top_per_key
from relaylens.settings import DEFAULTS, Settings
from relaylens.storage.scratch import materialize

# Tokenize the full text into distinct words, in any Unicode script. URLs and hashtags are stripped
# so that notes with and without hashtags are classified the same way.
WORDS_EXPR = (
    r"array_distinct(regexp_extract_all(regexp_replace(lower(coalesce(content, '')),"
    r" r'https?://\S+|#\S+', ' '), r'\p{L}[\p{L}\p{M}\p{N}]*', 0))"
)


@dataclass(frozen=True)
class TopicOptions:
    """Model size and convergence settings for the topic model.

    ``tolerance`` is the maximum fraction of notes that may still change topic at convergence.
    Words are hashed into ``features`` buckets, so none is out of vocabulary and the model sent to
    tasks is bounded by ``max_topics * features`` parameters regardless of vocabulary size.
    """

    max_topics: int = 24
    features: int = 1 << 18
    tolerance: float = 0.01
    words_shown: int = 8
    seed: int = 1


def _term_weight(doc_freq: Column, num_notes: int) -> Column:
    """Return a weight near 1 for most terms, downweighting rare terms and those in over 10% of notes."""
    return (
        doc_freq / (doc_freq + 2) * least(log10((num_notes + 1) / doc_freq), lit(1))
    ) ** 2


def _vectorize_notes(
    notes: DataFrame, num_notes: int, options: TopicOptions
) -> DataFrame:
    """Add a weighted ``features`` vector with one dimension per observed hash bucket, and materialize."""
    buckets_expr = f"array_distinct(transform(words, word -> string(pmod(xxhash64(word), {options.features:d}))))"
    hashed = notes.withColumn("slots", expr(buckets_expr))
    doc_freqs = hashed.select(explode("slots").alias("slot")).groupBy("slot").count()
    vocabulary, weights = zip(
        *sorted(
            doc_freqs.select("slot", _term_weight(col("count"), num_notes)).collect()
        )
    )
    count_vectors = CountVectorizerModel.from_vocabulary(
        list(vocabulary), "slots", "counts"
    ).transform(hashed)
    scaler = ElementwiseProduct(
        scalingVec=list(weights), inputCol="counts", outputCol="features"
    )
    return materialize(scaler.transform(count_vectors).drop("slots", "counts"))


def _initial_topic(options: TopicOptions) -> Column:
    """Assign an initial topic by weighted sampling of one word. Identical word sets get the same topic."""

    def sampling_key(feature: Column, weight: Column) -> Column:
        feature_hash = xxhash64(lit(options.seed), feature)
        return struct(
            (-log(feature_hash / 2.0**64 + 0.5) / weight).alias("time"),
            feature_hash.alias("lot"),
        )

    vector = unwrap_udt("features")
    return pmod(
        array_min(zip_with(vector["indices"], vector["values"], sampling_key))["lot"],
        lit(options.max_topics),
    )


def _fit(vectors: DataFrame, num_notes: int, options: TopicOptions) -> NaiveBayesModel:
    estimator = NaiveBayes(
        predictionCol="topic", probabilityCol="", rawPredictionCol=""
    )
    model = estimator.fit(vectors.withColumn("label", _initial_topic(options)))
    while True:
        labelled = model.transform(vectors).withColumnRenamed("topic", "label")
        model = estimator.fit(labelled)
        transitions = (
            model.transform(labelled).groupBy("label", "topic").count().collect()
        )
        # The refitted model reindexes the remaining labels from 0.
        labels = sorted({row.label for row in transitions})
        if (
            sum(n for label, topic, n in transitions if labels.index(label) != topic)
            <= options.tolerance * num_notes
        ):
            return model


def _get_top_words(predictions: DataFrame, num_notes: int, top_n: int) -> DataFrame:
    """Return the ``top_n`` words per topic, scored by in-topic frequency and exclusivity."""
    counts = materialize(
        predictions.select("topic", explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    counts = lookup_join(
        counts, counts.groupBy("word").agg(F.sum("count").alias("overall")), "word"
    )
    score = (
        col("count")
        * col("count")
        / col("overall")
        * _term_weight(col("overall"), num_notes)
    )
    top_words = top_per_key(
        counts.withColumn("merit", score),
        ["topic"],
        [desc("merit"), "word"],
        top_n,
        "place",
    )
    concatenated_words = expr(
        "array_join(sort_array(collect_list((place, word))).word, ' ')"
    )
    return top_words.groupBy("topic").agg(concatenated_words.alias("top_words"))


def with_topics(notes: DataFrame, options: TopicOptions = TopicOptions()) -> DataFrame:
    """Replace the ``words`` column of materialized notes with ``topic`` and ``top_words``.

    Both are null only for a note without words.
    """
    passthrough_cols = notes.drop("words").columns
    nonempty_notes = notes.filter("size(words) > 0")
    empty_notes = notes.filter("size(words) = 0").selectExpr(
        *passthrough_cols, "int(NULL) AS topic", "string(NULL) AS top_words"
    )
    num_notes = nonempty_notes.count()
    if not num_notes:
        return empty_notes
    vectors = _vectorize_notes(nonempty_notes, num_notes, options)
    predictions = (
        _fit(vectors, num_notes, options)
        .transform(vectors)
        .withColumn("topic", col("topic").cast("int"))
    )
    enriched_notes = predictions.join(
        broadcast(_get_top_words(predictions, num_notes, options.words_shown)), "topic"
    )
    return union_by_name(enriched_notes.select(empty_notes.columns), empty_notes)


def compute_topic_trends(
    sightings: DataFrame,
    settings: Settings = DEFAULTS,
    options: TopicOptions = TopicOptions(),
) -> DataFrame:
    """Aggregate note, author and engagement metrics by topic and creation date, up to today.

    ``untagged_notes`` counts notes without hashtags, which hashtag trends miss. ``note_share`` is
    the topic's fraction of that day's notes. Notes without words are grouped under a null topic so
    that daily totals are complete.
    """
    events = materialize(
        get_content_events(
            sightings,
            f"if(kind = {NOTE}, {WORDS_EXPR}, NULL) AS words",
            f"size({extract_hashtags('tags')}) = 0 AS untagged",
        )
    )
    notes = filter_created_until(events.filter(f"kind = {NOTE}"), settings.today)
    points_by_target = (
        engagements(events)
        .groupBy(col("target").alias("id"))
        .agg(expr(f"sum({kind_weight('kind', settings.engagement_points)}) AS points"))
    )
    daily_stats = (
        with_topics(
            notes.select("id", "pubkey", "created_date", "untagged", "words"), options
        )
        .join(points_by_target, "id", "left")
        .fillna({"points": 0})
        .groupBy(col("created_date").alias("topic_date"), "topic", "top_words")
        .agg(
            count("*").alias("note_count"),
            count_if("untagged").alias("untagged_notes"),
            count_distinct("pubkey").alias("author_count"),
            count_if(col("points") > 0).alias("engaged_notes"),
            F.sum("points").alias("total_points"),
        )
    )
    daily_total = F.sum("note_count").over(Window.partitionBy("topic_date"))
    return daily_stats.withColumn("note_share", col("note_count") / daily_total)
