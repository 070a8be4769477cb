"""Jobs that run the corpus operators with production settings on the tables in ``data_dir``."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, floor, sha2, size, transform, when

from relaylens.llm.jaccard_join import cluster_near_duplicates
from relaylens.llm.licenses import scan_licenses
from relaylens.llm.neighbours import build_index, nearest_neighbours
from relaylens.llm.packing import pack_documents
from relaylens.llm.pii import replace_personal_data
from relaylens.llm.sentence_pieces import PieceCodec
from relaylens.llm.substring_dedup import remove_repeated_passages
from relaylens.llm.top_k import top_inner_products
from relaylens.llm.toxicity import fit_toxicity
from relaylens.llm.warc import read_warc, resolve_revisits, write_warc
from relaylens.llm.words import normalize_whitespace, word_count
from relaylens.storage.scratch import scratch_path

# Spark redacts settings with "secret" in their names from its logs.
SURROGATE_SECRET_CONF = "spark.relaylens.llm.surrogateSecret"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_surrogate_secret(spark: SparkSession) -> bytes | None:
    """Return the secret key for PII surrogates from the session config, or None if unset."""
    return spark.conf.get(SURROGATE_SECRET_CONF, "").encode() or None


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in an earlier document; return word counts and a hash of the remaining text."""
    docs = remove_repeated_passages(read_table(spark, data_dir, "documents"), window=50)
    text_hash = sha2(normalize_whitespace(col("text")), 256).alias("kept_sha256")
    return docs.select("doc_id", "n_words", "n_removed", text_hash)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with 20% of the labels held out, then score every document."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    scored = fit_toxicity(docs, labels.filter(~held_out)).score(docs)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        "peak_gain",
        "peak_word",
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII with surrogates and return each document's text and surrogate positions."""
    docs = replace_personal_data(
        read_table(spark, data_dir, "documents"), get_surrogate_secret(spark)
    )
    return docs.select(
        "doc_id", "text", size("surrogates").alias("n_surrogates"), "surrogates"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all documents for license notices."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner products for every 100th vector, using fixed point with 10 fractional bits."""
    fixed_point = transform(
        "embedding",
        lambda x: when(F.abs(x) < float("inf"), floor(1024 * x.cast("double"))),
    )
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", fixed_point
    )
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def pack_words(docs: DataFrame) -> DataFrame:
    """Build a sequence packing plan using word counts as token counts."""
    return pack_documents(
        docs.select("doc_id", word_count(col("text")).alias("n_tokens"))
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's placement in packed sequences of 512 to 8,192 words."""
    return pack_words(read_table(spark, data_dir, "documents"))


def sentencepiece_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize every document and check the decode round trip. Defaults to the model in ``TOKENIZER_DIR``."""
    codec = PieceCodec.load(
        spark, model_path or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    docs = codec.encode(read_table(spark, data_dir, "documents"))
    return docs.select("doc_id", "token_ids", "n_tokens", "round_trip", "parity")


def warc_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages as WARC to ``folder`` (default: a new shared scratch path) and read the records back."""
    folder = folder or scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), folder, revisit_from_bytes=0)
    records = resolve_revisits(read_warc(spark, folder, most_payload_bytes=0))
    pages = records.filter(~col("record_type").eqNullSafe("warcinfo"))
    return pages.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5 approximate nearest neighbours of every 50th vector by cosine similarity."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors.filter("vec_id % 50 = 0"), build_index(vectors), k=5
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.8 on 5-word shingles."""
    docs = cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=5, threshold=0.8
    )
    return docs.select("doc_id", "n_shingles", "component_id")
