"""Build a training sequence plan from raw documents: filter, deduplicate, pseudonymise, pack.

Each stage consumes the previous stage's output. All but the last preserve their input columns and
recompute ``n_chars`` when the text changes. Edge cases follow the operators' docstrings: null and
empty texts, null ids and extra columns pass through every stage, duplicate rows that contain words
are reduced to one, and an empty table produces an empty plan.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from relaylens.llm.frames import rewrite_texts
from relaylens.llm.jaccard_join import drop_near_duplicates
from relaylens.llm.jobs import pack_words, read_table, get_surrogate_secret
from relaylens.llm.pii import replace_personal_data
from relaylens.llm.substring_dedup import remove_repeated_passages
from relaylens.llm.toxicity import fit_toxicity
from relaylens.storage.scratch import materialize


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in ``sf_dir`` and drop the documents it flags."""
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return model.drop_toxic(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each 50-word passage only in the first document that contains it. No documents are dropped."""
    return _recompute_n_chars(
        rewrite_texts(docs, lambda texts: remove_repeated_passages(texts, window=50))
    )


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values."""
    return _recompute_n_chars(
        rewrite_texts(
            docs,
            lambda texts: replace_personal_data(texts, get_surrogate_secret(spark)),
        )
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's words into training sequences."""
    return pack_words(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("pii", pseudonymise),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
