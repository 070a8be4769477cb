"""Tests for exact and approximate vector search against a brute-force baseline."""

import math

import numpy as np
import pyarrow as pa
import pytest

from relaylens.llm import jobs, neighbours, statements, top_k
from relaylens.llm.neighbours import build_index, nearest_neighbours
from relaylens.llm.top_k import top_inner_products
from tests.helpers import to_multiset
from tests.llm.corpora import assert_matches_statement, vectors

INVALID_VECTORS = [
    (9000, None),
    (9100, [1.0, None]),
    (9200, [math.nan, 1.0]),
    (9300, [-math.inf, 1.0]),
    (None, [1.0, 1.0]),
]


def brute_force(ids, matrix, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = (matrix * matrix[ids.index(query_id)]).sum(axis=1).tolist()
        top_matches = sorted(
            (-score, vec_id) for vec_id, score in zip(ids, scores) if vec_id != query_id
        )[:k]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_matches, 1)
        ]
    return rows


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_exact_top_k_matches_reference_sql(spark, large_dir):
    assert_matches_statement(
        jobs.exact_top_k(spark, large_dir), large_dir, statements.EXACT_TOP_K
    )


@pytest.mark.parametrize(
    "element, coordinates_from",
    [(pa.int64(), 0.0), (pa.int64(), 2.0), (pa.float64(), 0.8)],
)
def test_exact_top_k_handles_skewed_norms_ties_and_many_shards(
    spark, element, coordinates_from
):
    rng = np.random.default_rng(7)
    matrix = np.abs(
        rng.normal(size=(3000, 6)) * rng.lognormal(3, 0.5, (3000, 1))
    ).round()
    matrix[::3] = 4 * matrix[1]
    matrix[20], matrix[40] = 0, -matrix[41]
    matrix = matrix.astype(element.to_pandas_dtype())
    ids = list(range(-1000, 2000))
    vectors_df = vectors(spark, zip(ids, matrix.tolist()), element)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    result_df = top_inner_products(
        queries_df, vectors_df, coordinates_from=coordinates_from, shard_numbers=1800
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force(ids, matrix, ids[::20], 10)
    )


def test_coordinate_pruning_drops_most_candidates_without_false_negatives():
    matrix = l2_normalize(np.random.default_rng(8).normal(size=(1000, 6)))
    feasible = top_k._Bucket(np.arange(1000), matrix, np.ones(1000)).by_coordinates(
        matrix[:50], np.full(50, 0.9)
    )
    assert feasible[matrix[:50] @ matrix.T >= 0.9].all() and feasible.mean() < 0.2


def test_exact_top_k_handles_edge_case_vectors(spark, tmp_path):
    rows = [
        (0, [1.0, -0.0001]),
        (0, [1.0, -0.0001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [2.0**40, 1.0]),
        (4, [1e30]),
    ]
    vectors_df = vectors(spark, rows + INVALID_VECTORS).selectExpr(
        "*", "1 AS id", "2 AS length"
    )
    vectors_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = [(4, 2**63 - 1), (3, 2**60 - 1024), (1, 2**19), (1, 2**19), (2, 0)]
    actual = sorted(jobs.exact_top_k(spark, tmp_path).collect())
    assert actual == [(0, rank, *row) for rank, row in enumerate(expected, 1)]


def test_ann_recall_and_scores_on_sample_vectors(spark, large_dir):
    ids, matrix = zip(
        *jobs.read_table(spark, large_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    matrix = l2_normalize(np.array(matrix))
    ground_truth = {
        (row[0], row[2])
        for row in brute_force(
            ids, matrix, [vec_id for vec_id in ids if vec_id % 50 == 0], 5
        )
    }
    actual = jobs.approximate_neighbours(spark, large_dir).collect()
    recall = len(ground_truth & {(row.query_id, row.vec_id) for row in actual}) / len(
        ground_truth
    )
    assert len(actual) == len(ground_truth) and recall == actual[0].sample_recall >= 0.9
    for row in actual:
        assert row.score == pytest.approx(
            matrix[ids.index(row.query_id)] @ matrix[ids.index(row.vec_id)], abs=1e-14
        )


def test_ann_handles_clusters_duplicate_vectors_and_many_shards(spark):
    rng = np.random.default_rng(9)
    matrix = rng.normal(size=(40, 100))[rng.integers(40, size=3000)] + 0.4 * rng.normal(
        size=(3000, 100)
    )
    matrix[::3] = matrix[0]
    ids = list(range(3000))
    vectors_df = vectors(spark, zip(ids, matrix.tolist()))
    index = build_index(vectors_df)
    actual = index.search(
        index.prepare(vectors_df.where("vec_id % 10 = 0")),
        5,
        probes=4,
        shard_numbers=20_000,
    ).collect()
    ground_truth = {
        (row[0], row[2]) for row in brute_force(ids, l2_normalize(matrix), ids[::10], 5)
    }
    assert index.sizes.sum() == 3000 and len(
        ground_truth & {(row.query_id, row.vec_id) for row in actual}
    ) >= 0.97 * len(ground_truth)
    assert [row.vec_id for row in sorted(actual) if row.query_id == 30] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_distant_vectors_are_pruned_before_reading_later_dimensions():
    matrix = np.random.default_rng(10).normal(size=(201, 128))
    batch = pa.record_batch({"id": np.arange(201), "vector": matrix.tolist()})
    query, candidates = (
        neighbours._ColumnBlocks(part, np.eye(128, dtype=np.float32))
        for part in (batch[:1], batch[1:])
    )
    candidates.blocks[1:] = [None] * 7
    assert np.isinf(
        candidates.survivors(query, np.array([0]), np.array([0.05]), 2.1)
    ).all()


def test_ann_handles_edge_case_vectors(spark):
    rows = [(0, [1.0, 0.0])] * 2 + [
        (2, [1e200]),
        (1, [1e-200, 0.0]),
        (3, [-3.0, 4.0]),
        (50, [0.0, 0.0]),
        (4, []),
    ]
    rows = vectors(spark, rows + INVALID_VECTORS).selectExpr(
        "*", "1 AS id", "2 AS list"
    )
    result_df = nearest_neighbours(
        rows.where("vec_id % 50 = 0"), build_index(rows)
    ).drop("sample_recall")
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 1.0),
        (0, 3, 3, -0.6),
    ]


def test_empty_queries_or_corpus_return_no_results(spark):
    single_row_df = vectors(spark, [(1, [1.0, 2.0])])
    empty_df = vectors(spark, [])
    for queries_df, vectors_df in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
    ):
        assert (
            top_inner_products(queries_df, vectors_df).count()
            == nearest_neighbours(queries_df, build_index(vectors_df)).count()
            == 0
        )
