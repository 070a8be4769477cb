"""Detect license notices by retrieving candidate templates with MinHash bands and verifying exact containment.

Uses only built-in Spark functions. Retrieval runs in a single code-generated loop over windows and
bands, and only the few candidate matches and their texts are shuffled.

Each band compares a template's minimum hash with that of every window. Suppose a text contains c of a
template's t shingles, each in a window of w shingles. The union of the template and those windows has
at most cw + t - c shingles, and the band collides if any of the c has the minimum hash in that union.
For containment of at least q, the collision probability is at least 1 / (w + 1/q - 1), regardless of
template length or where the shingles occur. Each band has one row, because a three-word notice is too
small a fraction of its window to match on several.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from relaylens.llm.frames import broadcast_if_small, sparse_lookup
from relaylens.llm.license_templates import standard_templates


def min_bands_required(
    window_shingles: int, threshold: float, miss_probability: float
) -> int:
    """Return the minimum number of bands for a false negative rate of at most ``miss_probability``."""
    collision_prob = 1 / (window_shingles + 1 / threshold - 1)
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss_probability) / math.log1p(-collision_prob))
    )


def _words(text_col: str) -> Column:
    return regexp_extract_all(
        lower(coalesce(text_col, lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )


def _shingles(words_col: str, width: int) -> Column:
    starts = when(
        size(words_col) >= width, sequence(lit(1), size(words_col) - width + 1)
    )
    return transform(
        starts, lambda start: array_join(F.slice(words_col, start, width), " ")
    )


def _band_seeds(num_bands: int) -> Column:
    return explode(array(*(xxhash64(lit(band)) for band in range(num_bands)))).alias(
        "seed"
    )


def _band_hash(shingle_hash: Column) -> Column:
    return xxhash64(shingle_hash.bitwiseXOR(col("seed")))


def _template_bands(templates: DataFrame, num_bands: int) -> DataFrame:
    """Return a (template, minhash) row for each band of each template."""
    return (
        templates.select("template", explode("shingles").alias("shingle"))
        .select(
            "template",
            xxhash64(split("shingle", " ")).alias("hash"),
            _band_seeds(num_bands),
        )
        .groupBy("template", "seed")
        .agg(F.min(_band_hash(col("hash"))).alias("minhash"))
        .drop("seed")
    )


def _window_bands(
    texts: DataFrame, width: int, window_shingles: int, num_bands: int
) -> DataFrame:
    """Return a (row_hash, minhash) row for each band of each window. Windows overlap to cover every shingle."""
    starts = sequence(
        lit(0), greatest(size("words") - width, lit(0)), lit(window_shingles)
    )
    words = [
        get("words", col("start") + offset)
        for offset in range(window_shingles + width - 1)
    ]
    hashes = {
        f"hash_{offset}": xxhash64(*words[offset : offset + width])
        for offset in range(window_shingles)
    }
    return (
        texts.select("row_hash", _words("text").alias("words"))
        .select("row_hash", "words", explode(starts).alias("start"))
        .withColumns(hashes)
        .select("row_hash", *hashes, _band_seeds(num_bands))
        .select(
            "row_hash",
            least(*(_band_hash(col(name)) for name in hashes)).alias("minhash"),
        )
    )


def _flag_best_matches(matches: DataFrame) -> DataFrame:
    """Flag a match as ``best`` unless a higher-scoring match covers most of its matched shingles.

    The score is the number of template shingles matched minus the number missed.
    """
    score = 2 * size("shared") - col("n_shingles")
    doc_matches = collect_list(struct(score.alias("merit"), "shared")).over(
        Window.partitionBy("id", "row_hash")
    )

    def supersedes(other: Column) -> Column:
        return (other["merit"] > score) & (
            2 * size(array_intersect("shared", other["shared"])) > size("shared")
        )

    return matches.withColumn("rivals", doc_matches).withColumn(
        "best", ~exists("rivals", supersedes)
    )


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    threshold: float = 0.8,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    window_shingles: int = 8,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Return one row per (document, template) pair with containment of at least ``threshold``.

    Containment is the fraction of the template's distinct shingles found in the document.
    ``templates`` has (license, form, text) rows and defaults to the standard templates. Words are
    case-insensitive runs of letters and digits. Output columns are the id, ``license``, ``form``, the
    template's ``n_shingles``, ``n_shared``, ``containment``, ``first_word`` (zero-based) and ``best``, which
    is false when a closer template, such as another version of the license, matches the same words.

    Texts are never truncated. Documents without a match are omitted, and texts and templates that
    are null or shorter than one shingle match nothing. Duplicate rows are reported once, null ids
    are treated like any other id, and tied matches are all ``best``. Other columns are not read.
    """
    if not (
        0 < threshold <= 1
        and 0 < miss_probability < 1
        and shingle_words >= 1
        and window_shingles >= 2
    ):
        raise ValueError(
            "shares lie between 0 and 1, a shingle has a word, and a window has two shingles"
        )
    num_bands = min_bands_required(window_shingles, threshold, miss_probability)
    templates = (
        standard_templates(docs.sparkSession) if templates is None else templates
    )
    templates = (
        templates.select("license", "form", _words("text").alias("words"))
        .distinct()
        .withColumn("template", xxhash64(to_json(struct("license", "form", "words"))))
        .select(
            "template",
            "license",
            "form",
            array_distinct(_shingles("words", shingle_words)).alias("shingles"),
        )
    )
    # Include the id in the join key so duplicate texts spread across tasks instead of causing skew.
    texts = (
        docs.select(id_col, text_col)
        .toDF("id", "text")
        .withColumn("row_hash", xxhash64("id", "text"))
    )

    candidates = (
        _window_bands(texts, shingle_words, window_shingles, num_bands)
        .join(broadcast_if_small(_template_bands(templates, num_bands)), "minhash")
        .select("row_hash", "template")
        .distinct()
        .groupBy("row_hash")
        .agg(collect_list("template").alias("retrieved"))
    )
    matches = (
        sparse_lookup(texts, candidates, "row_hash")
        .withColumn("words", _words("text"))
        .withColumn("own", _shingles("words", shingle_words))
        .select("id", "row_hash", "own", explode("retrieved").alias("template"))
        .join(broadcast_if_small(templates), "template")
        .withColumns(
            {
                "shared": array_intersect("own", "shingles"),
                "n_shingles": size("shingles"),
            }
        )
        .withColumn("containment", size("shared") / col("n_shingles"))
        .filter(col("containment") >= threshold)
        .withColumn("first_word", array_position("own", get("shared", 0)) - 1)
        .drop("own", "shingles")
        .distinct()
    )
    n_shared = size("shared").alias("n_shared")
    return _flag_best_matches(matches).select(
        col("id").alias(id_col),
        "license",
        "form",
        "n_shingles",
        n_shared,
        "containment",
        "first_word",
        "best",
    )
