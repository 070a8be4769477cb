"""Tests for the license scan against a brute-force containment check of every template in every document."""

import random

import pyarrow as pa
import regex
from pyspark.sql.functions import lit

from relaylens.llm import jobs
from relaylens.llm.license_templates import standard_templates
from relaylens.llm.licenses import min_bands_required, scan_licenses
from tests.helpers import to_multiset
from tests.llm.corpora import documents, apply_random_edits, make_df, random_words


def shingles(text):
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def assert_matches_brute_force(result, rows):
    template_rows = standard_templates(result.sparkSession).collect()
    templates = [(row.license, row.form, shingles(row.text)) for row in template_rows]
    expected = [
        (doc_id, license, form, len(doc_shingles & template_shingles))
        for doc_id, doc_shingles in (
            (doc_id, shingles(text)) for doc_id, text in set(rows)
        )
        for license, form, template_shingles in templates
        if 5 * len(doc_shingles & template_shingles) >= 4 * len(template_shingles)
    ]
    assert expected and to_multiset(
        result.select("doc_id", "license", "form", "n_shared")
    ) == to_multiset(expected)


def test_band_count_is_minimal_for_target_false_negative_rate():
    n_bands = min_bands_required(8, 0.8, 1e-4)
    assert (1 - 1 / 8.25) ** n_bands <= 1e-4 < (1 - 1 / 8.25) ** (n_bands - 1)


def test_sample_documents_match_brute_force(spark, small_dir):
    rows = (
        jobs.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_matches_brute_force(jobs.license_scan(spark, small_dir), rows)


def test_handles_edited_notices_at_every_offset_and_edge_cases(spark):
    rng = random.Random(6)
    texts = [
        " ".join(
            random_words(rng, offset)
            + apply_random_edits(rng, row.text.split(), offset % 5)
            + random_words(rng, rng.randrange(9))
        )
        for row in standard_templates(spark).collect()
        for offset in range(16)
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[0]),
        (-1, None),
        (-2, ""),
        (-3, "rights reserved"),
    ]
    rows.append(
        (-4, " ".join(random_words(rng, 100_000)) + "\n * ALL RIGHTS\n * RESERVED")
    )
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["license", "id", "words", "seed"], lit("own"))
    )
    assert_matches_brute_force(scan_licenses(docs), rows)


def test_closest_template_is_flagged_as_best_match(spark):
    templates = standard_templates(spark).collect()
    rows = [(doc_id, f"two words {row.text}") for doc_id, row in enumerate(templates)]
    best_matches = (
        scan_licenses(documents(spark, rows))
        .filter("best")
        .select("doc_id", "license", "first_word")
    )
    assert to_multiset(best_matches) == to_multiset(
        (doc_id, row.license, 2) for doc_id, row in enumerate(templates)
    )


def test_handles_custom_templates_and_empty_input(spark):
    rows = [("own", "a", "Für den Hausgebrauch")] * 2 + [
        ("short", "a", "den"),
        (None, None, None),
    ]
    templates = make_df(
        spark, rows, license=pa.string(), form=pa.string(), text=pa.string()
    )
    result = scan_licenses(
        documents(spark, [(1, "Nur FÜR den Hausgebrauch.")]), templates
    )
    assert result.collect() == [(1, "own", "a", 1, 1, 1.0, 1, True)]
    assert scan_licenses(documents(spark, []), templates.limit(0)).count() == 0
