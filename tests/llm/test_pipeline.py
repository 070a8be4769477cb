"""End-to-end tests for the corpus pipeline. The insults, email address and all other text are synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import length, lit

import corpus_pipeline
from relaylens.storage.scratch import materialize
from tests.llm.corpora import documents, make_df, random_words


def write_corpus(spark, folder, rows, labels):
    extra_columns = dict.fromkeys(
        ["lang", "score", "n_words", "component_id", "surrogates", "rest", "n_tokens"],
        lit("own"),
    )
    docs = documents(spark, rows).withColumns(
        {"n_chars": length("text").cast("long"), **extra_columns}
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    make_df(spark, labels, doc_id=pa.int64(), toxic=pa.int32()).write.parquet(
        f"{folder}/labels.parquet"
    )
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_applies_only_expected_changes(spark, tmp_path):
    rng = random.Random(16)
    texts = {doc_id: random_words(rng, 120, 400) for doc_id in range(400)}
    for doc_id in range(0, 400, 4):
        for insult in ("grobnak", "snurfle", "blortish"):
            texts[doc_id].insert(rng.randrange(120), insult)
    texts[401] = texts[1][:-1]
    texts[402] = [*random_words(rng, 60, 400), *texts[2][:55], "end"]
    texts[403] = ["write", "to", "jo@example.org"]
    texts[405] = random_words(rng, 20_000, 400)
    expected = {doc_id: " ".join(words) for doc_id, words in texts.items()} | {
        406: None,
        407: "",
        None: "no id",
    }
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)]
    docs = source_docs = write_corpus(
        spark, tmp_path, [*expected.items(), (3, expected[3])], labels
    )

    def run_stage(stage_name):
        nonlocal docs
        docs = materialize(
            dict(corpus_pipeline.STAGES)[stage_name](spark, docs, str(tmp_path))
        )
        rows = docs.collect()
        assert docs.dtypes == source_docs.dtypes and {row[3:] for row in rows} == {
            ("own",) * 7
        }
        assert all(
            row.n_chars == (None if row.text is None else len(row.text)) for row in rows
        )
        return {row.doc_id: row.text for row in rows}

    expected = {
        doc_id: text
        for doc_id, text in expected.items()
        if doc_id is None or doc_id % 4
    }
    assert run_stage("toxicity") == expected
    del expected[401]
    assert run_stage("jaccard_join") == expected and docs.count() == len(expected)
    expected[402] = " ".join([*texts[402][:60], "end"])
    assert run_stage("substring_dedup") == expected
    actual = run_stage("pii")
    assert [doc_id for doc_id in expected if actual[doc_id] != expected[doc_id]] == [
        403
    ]
    token_counts = (
        corpus_pipeline.pack(spark, docs, str(tmp_path))
        .groupBy("doc_id")
        .sum("n_tokens")
    )
    assert dict(token_counts.collect()) == {
        doc_id: len((text or "").split()) for doc_id, text in expected.items()
    }


def test_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
