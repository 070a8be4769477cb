"""Approximate nearest neighbour search by cosine similarity, using an inverted file (IVF) index.

Based on ADSampling (Gao and Long, SIGMOD 2023), which scans one block of dimensions at a time. Unit
vectors are randomly rotated, so the squared distance over the first d of D dimensions, times D/d,
estimates the full one. A candidate is pruned once that estimate exceeds the squared distance of the
query's k-th neighbour by the factor (1 + epsilon / sqrt(d))^2. A true neighbour is pruned with a
probability of about exp(-epsilon^2).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, get, lit, pmod, xxhash64

from relaylens.llm.arrays import offsets, list_parent_indices, concat_ranges, runs
from relaylens.llm.batches import Batches, Columns, add_columns, map_batches
from relaylens.llm.vectors import (
    QUERY_BLOCK_ROWS,
    ELEMENTS_PER_SHARD,
    TopKAccumulator,
    to_padded_matrix,
    deduplicate_queries,
    paired_inner_products,
    iter_query_blocks,
    rank_top_k,
    search_shards,
    select_valid_vectors,
)
from relaylens.storage.scratch import materialize

_BLOCK_DIMENSIONS = 16
_BLOCK_ROWS = 1024
# Above this fraction of active pairs, a dense matrix product is faster than gathering the pairs.
_DENSE_FRACTION = 0.05
_SAMPLE_ROWS_PER_LIST = 16
# K-means has converged when an iteration improves the sample's mean cosine similarity by less than this.
_CONVERGENCE_TOLERANCE = 1e-3
# Upper bound on the float32 rounding error of a squared distance between unit vectors.
_ROUNDING_TOLERANCE = 1e-4


def _rescale_vectors(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled vectors and their norms. Scaling by powers of two preserves cosines and avoids overflow."""
    rows = to_padded_matrix(
        vectors, max(width, pc.max(pc.list_value_length(vectors)).as_py() or 0)
    )
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows[:, :width], np.sqrt((rows * rows).sum(axis=1))


def _l2_normalize(vectors: pa.Array, width: int) -> np.ndarray:
    rows, norms = _rescale_vectors(vectors, width)
    return (rows / norms[:, None]).astype(np.float32)


def _select_nonzero_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    return select_valid_vectors(vectors, id_col, vector_col, "double").filter(
        "exists(vector, x -> x != 0)"
    )


def _fit_centroids(sample: np.ndarray, num_lists: int) -> np.ndarray:
    """Fit centroids with spherical k-means. ``sample`` must contain unit vectors in random order."""
    centroids = sample[:num_lists].copy()
    similarity = -np.inf
    while True:
        chunks = np.array_split(sample, len(sample) // _BLOCK_ROWS + 1)
        assignments = np.concatenate(
            [(chunk @ centroids.T).argmax(axis=1) for chunk in chunks]
        )
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, sample)
        norms = np.linalg.norm(sums, axis=1)
        centroids[norms > 0] = sums[norms > 0] / norms[norms > 0, None]
        prev_similarity = similarity
        similarity = norms.sum() / len(sample)
        if similarity - prev_similarity < _CONVERGENCE_TOLERANCE:
            return centroids


class _ColumnBlocks:
    """A batch of rows whose rotated unit vectors are split into blocks of dimensions."""

    def __init__(self, rows: pa.RecordBatch, rotation: np.ndarray) -> None:
        self.ids = rows["id"].to_numpy()
        self.vectors, self.lengths = _rescale_vectors(rows["vector"], len(rotation))
        rotated = (self.vectors / self.lengths[:, None]).astype(np.float32) @ rotation
        split_points = range(_BLOCK_DIMENSIONS, len(rotation), _BLOCK_DIMENSIONS)
        self.blocks = [
            np.ascontiguousarray(block)
            for block in np.split(rotated, split_points, axis=1)
        ]
        self.squares = [(block * block).sum(axis=1) for block in self.blocks]

    def survivors(
        self,
        queries: "_ColumnBlocks",
        query_subset: np.ndarray,
        radius_sq: np.ndarray,
        epsilon: float,
    ) -> np.ndarray:
        """Return squared distances from the queries in ``query_subset`` to each row, or infinity for pruned pairs."""
        distances = np.zeros((len(query_subset), len(self.ids)), np.float32)
        active = queries.ids[query_subset, None] != self.ids
        dims_scanned, width = 0, self.vectors.shape[1]
        column_blocks = zip(self.blocks, self.squares, queries.blocks, queries.squares)
        for block, sq_norms, query_block, query_sq_norms in column_blocks:
            if np.count_nonzero(active) > _DENSE_FRACTION * active.size:
                distances += (
                    query_sq_norms[query_subset, None]
                    + sq_norms
                    - 2 * query_block[query_subset] @ block.T
                )
            else:
                query, row = np.nonzero(active)
                distances[query, row] += np.square(
                    query_block[query_subset[query]] - block[row]
                ).sum(axis=1)
            dims_scanned += block.shape[1]
            threshold_ratio = min(
                1, dims_scanned / width * (1 + epsilon / math.sqrt(dims_scanned)) ** 2
            )
            active &= (
                distances
                <= (threshold_ratio * radius_sq + _ROUNDING_TOLERANCE)[:, None]
            )
            if not active.any():
                break
        return np.where(active, distances, np.inf)

    def offer_nearest(
        self,
        queries: "_ColumnBlocks",
        query_subset: np.ndarray,
        distances: np.ndarray,
        top_k: TopKAccumulator,
        k: int,
    ):
        """Rescore the top-``k`` candidates by cosine similarity of the original vectors and update ``top_k``."""
        kth = min(k, len(self.ids)) - 1
        threshold = (
            np.partition(distances, kth, axis=1)[:, kth, None] + _ROUNDING_TOLERANCE
        )
        query, row = np.nonzero(np.isfinite(distances) & (distances <= threshold))
        if len(query):
            query = query_subset[query]
            products = paired_inner_products(queries.vectors, query, self.vectors, row)
            top_k.offer(
                query,
                self.ids[row],
                products / (queries.lengths[query] * self.lengths[row]),
            )


class _InvertedLists:
    """The complete or partial inverted lists stored in one shard."""

    def __init__(
        self, rows: pa.RecordBatch, rotation: np.ndarray, k: int, epsilon: float
    ) -> None:
        rows = rows.sort_by([("list", "ascending"), ("id", "ascending")])
        list_ids = rows["list"].to_numpy()
        self._rotation = rotation
        self._k = k
        self._epsilon = epsilon
        self._parts = [
            (list_ids[start], _ColumnBlocks(rows.slice(start, count), rotation))
            for start, count in zip(
                *runs(list_ids, concat_ranges(0, runs(list_ids)[1]) // _BLOCK_ROWS)
            )
        ]

    def search(self, block: pa.RecordBatch) -> TopKAccumulator:
        """Find the nearest rows in each query's ``probed`` lists."""
        queries = _ColumnBlocks(block, self._rotation)
        top_k = TopKAccumulator(queries.ids, self._k, np.float64)
        query = list_parent_indices(pc.list_value_length(block["probed"]).to_numpy())
        probed = block["probed"].flatten().to_numpy()
        for list_id, part in self._parts:
            if len(query_subset := query[probed == list_id]):
                distances = part.survivors(
                    queries,
                    query_subset,
                    2 - 2 * top_k.floor[query_subset],
                    self._epsilon,
                )
                part.offer_nearest(queries, query_subset, distances, top_k, self._k)
        return top_k


def _assign_lists(batches: Batches, centroids: np.ndarray) -> Iterator[Columns]:
    for rows in iter_query_blocks(batches):
        yield {
            "list": (
                _l2_normalize(rows["vector"], centroids.shape[1]) @ centroids.T
            ).argmax(axis=1)
        }


def _rank_lists(vectors: pa.Array, centroids: np.ndarray) -> np.ndarray:
    """Return all list ids for each vector, nearest centroid first."""
    return np.argsort(
        -_l2_normalize(vectors, centroids.shape[1]).astype(float) @ centroids.T,
        axis=1,
        kind="stable",
    )


def _route_queries(
    batches: Batches,
    centroids: np.ndarray,
    sizes: np.ndarray,
    layout: np.ndarray,
    probes: int,
    k: int,
) -> Iterator[Columns]:
    """Emit each query once per shard holding any of its probed lists.

    Additional lists are probed if the nearest ``probes`` lists do not hold more than ``k`` rows.
    """
    first_shard, shard_counts = layout
    for queries in iter_query_blocks(batches):
        order = _rank_lists(queries["vector"], centroids)
        rows_before = np.cumsum(sizes[order], axis=1) - sizes[order]
        probed = np.zeros(order.shape, bool)
        np.put_along_axis(
            probed, order, (np.arange(len(sizes)) < probes) | (rows_before <= k), axis=1
        )
        # Each output row copies the query vector, so use smaller chunks when the shard fan-out is high.
        chunk_size = max(
            1,
            ELEMENTS_PER_SHARD
            // (centroids.shape[1] * int((first_shard + shard_counts).max() + 1)),
        )
        for start in range(0, len(queries), chunk_size):
            query, list_ids = np.nonzero(probed[start : start + chunk_size])
            shard_ids = concat_ranges(first_shard[list_ids], shard_counts[list_ids])
            query = np.repeat(start + query, shard_counts[list_ids])
            list_ids = np.repeat(list_ids, shard_counts[list_ids])
            run_starts, run_lengths = runs(query, shard_ids)
            yield {
                "id": queries["id"].take(query[run_starts]),
                "vector": queries["vector"].take(query[run_starts]),
                "shard": shard_ids[run_starts],
                "probed": pa.ListArray.from_arrays(offsets(run_lengths), list_ids),
            }


def _brute_force_search(
    batches: Batches, queries: pa.Table, width: int, k: int
) -> Iterator[Columns]:
    query_vectors, query_norms = _rescale_vectors(queries["vector"], width)
    top_k = TopKAccumulator(queries["id"].to_numpy(), k, np.float64)
    for rows in iter_query_blocks(batches):
        candidates, candidate_norms = _rescale_vectors(rows["vector"], width)
        cosines = (
            query_vectors @ candidates.T / np.outer(query_norms, candidate_norms)
        ).round(12)
        query, row = np.nonzero(cosines >= top_k.floor[:, None])
        top_k.offer(query, rows["id"].to_numpy()[row], cosines[query, row])
    yield top_k.columns()


def _plan_shard_layout(sizes: np.ndarray, rows_per_shard: int) -> np.ndarray:
    """Return each list's first shard and shard count. Small lists share a shard; large lists are split."""
    layout, shard, free_rows = [], -1, 0
    for size in sizes.tolist():
        if size <= free_rows:
            layout.append((max(shard, 0), min(size, 1)))
            free_rows -= size
        else:
            layout.append((shard + 1, math.ceil(size / rows_per_shard)))
            shard = shard + layout[-1][1]
            free_rows = max(rows_per_shard - size, 0)
    return np.array(layout).T


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index: materialized (id, vector, list) ``rows``, list ``centroids`` and ``sizes``, and a ``rotation``.

    Methods expect queries as (id, vector) rows returned by :meth:`prepare`.
    """

    rows: DataFrame
    centroids: np.ndarray
    sizes: np.ndarray
    rotation: np.ndarray

    @staticmethod
    def prepare(
        queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding"
    ) -> DataFrame:
        """Deduplicate and materialize the valid queries, keeping the smallest vector for each id."""
        return materialize(
            deduplicate_queries(_select_nonzero_vectors(queries, id_col, vector_col))
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        probes: int,
        epsilon: float = 2.1,
        shard_numbers: int = ELEMENTS_PER_SHARD,
    ) -> DataFrame:
        """Return the ``k`` nearest rows found in each query's ``probes`` nearest lists."""
        layout = _plan_shard_layout(self.sizes, shard_numbers // len(self.rotation) + 1)
        first_shard, shard_count = (get(lit(values), col("list")) for values in layout)
        sharded_rows = self.rows.withColumn(
            "shard", first_shard + pmod(xxhash64("id", "vector"), shard_count)
        )
        route = partial(
            _route_queries,
            centroids=self.centroids,
            sizes=self.sizes,
            layout=layout,
            probes=probes,
            k=k,
        )
        routed = map_batches(
            queries,
            route,
            "id long, vector array<double>, shard long, probed array<long>",
        )
        index_factory = partial(
            _InvertedLists, rotation=self.rotation, k=k, epsilon=epsilon
        )
        return search_shards(
            sharded_rows,
            routed,
            max(1, int(layout.sum(axis=0).max())),
            index_factory,
            k,
            "double",
        )

    def brute_force(self, queries: pa.Table, k: int) -> pa.Table:
        """Return the exact neighbours of a small query set as (query_id, vec_id, list), using a full scan."""
        search_fn = partial(
            _brute_force_search, queries=queries, width=len(self.rotation), k=k
        )
        nearest = rank_top_k(
            map_batches(
                self.rows, search_fn, "query_id long, vec_id long, score double"
            ),
            k,
        )
        with_list_ids = self.rows.selectExpr("id AS vec_id", "list").join(
            broadcast(nearest), "vec_id"
        )
        return (
            with_list_ids.groupBy("query_id", "vec_id")
            .agg(F.min("list").alias("list"))
            .toArrow()
        )

    def probes_for(
        self, queries: pa.Table, ground_truth: pa.Table, recall: float
    ) -> int:
        """Return the minimum number of lists to probe per query to reach the target ``recall``."""
        if not len(ground_truth):
            return 1
        list_ranks = np.argsort(_rank_lists(queries["vector"], self.centroids), axis=1)
        ranks = list_ranks[
            pc.index_in(ground_truth["query_id"], queries["id"]).to_numpy(),
            ground_truth["list"].to_numpy(),
        ]
        # Recall is estimated from a sample, so require a margin of one standard error above the target.
        quantile = min(1, recall + math.sqrt(recall * (1 - recall) / len(ranks)))
        return int(np.quantile(ranks, quantile, method="higher")) + 1


def build_index(
    vectors: DataFrame,
    num_lists: int | None = None,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    max_sample_elements: int = 1 << 23,
    seed: int = 0,
) -> VectorIndex:
    """Build an IVF index by assigning each valid row to its nearest centroid. Defaults to sqrt(rows) lists.

    Centroids are fitted on a sample of at most 64 rows per list and ``max_sample_elements`` vector
    elements. The number of lists is capped so that there are at least 16 sample rows per list.
    """
    rows = _select_nonzero_vectors(vectors, id_col, vector_col)
    row_count, width = rows.agg(
        F.count("*"), coalesce(F.max(F.size("vector")), lit(1))
    ).first()
    max_sample_rows = max(1, min(row_count, max_sample_elements // width))
    num_lists = max(
        1,
        min(
            num_lists or math.isqrt(row_count), max_sample_rows // _SAMPLE_ROWS_PER_LIST
        ),
    )
    size = min(max_sample_rows, 4 * _SAMPLE_ROWS_PER_LIST * num_lists)
    # Prefilter to about twice the sample size, so that each task does not send a full sample of rows.
    id_hash = xxhash64("id", lit(seed))
    candidates = deduplicate_queries(
        rows.filter(id_hash / 2.0**64 + 0.5 <= 2 * size / max(row_count, 1))
    )
    sample = candidates.orderBy(id_hash).limit(size).toArrow()
    centroids = (
        _fit_centroids(_l2_normalize(sample["vector"], width), num_lists)
        if len(sample)
        else np.ones((1, width), np.float32)
    )

    assign = partial(_assign_lists, centroids=centroids)
    rows = materialize(add_columns(rows, assign, "list int", vector=col("vector")))
    sizes = np.zeros(len(centroids), np.int64)
    for list_id, size in rows.groupBy("list").count().collect():
        sizes[list_id] = size
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((width, width))
    )
    return VectorIndex(rows, centroids, sizes, rotation.astype(np.float32))


def nearest_neighbours(
    queries: DataFrame,
    index: VectorIndex,
    k: int = 5,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    recall: float = 0.96,
    epsilon: float = 2.1,
    sample_queries: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` approximate neighbours per query as (query_id, rank, vec_id, score, sample_recall).

    The score is the double-precision cosine similarity of the original vectors. Ties are broken by
    the smaller id, and a query never matches its own id. Up to ``sample_queries`` queries are also
    searched by brute force to tune the number of probed lists for the target ``recall``.
    ``sample_recall`` is the recall measured on that sample.

    Rows with a null id are ignored, as are vectors that are null, zero or contain a null or non-finite
    element. Shorter vectors are zero-padded. Duplicate candidates are ranked separately, while queries
    are deduplicated by id. Other columns are not read. The result is empty if either input is empty.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k is at least 1, and the recall lies above 0 and up to 1")
    queries = index.prepare(queries, id_col, vector_col)
    sample = queries.orderBy(xxhash64("id")).limit(sample_queries).toArrow()
    ground_truth = index.brute_force(sample, k)
    results = materialize(
        index.search(
            queries, k, index.probes_for(sample, ground_truth, recall), epsilon
        )
    )
    true_pairs = broadcast(queries.sparkSession.createDataFrame(ground_truth))
    hits = (
        results.join(true_pairs, ["query_id", "vec_id"])
        .select("query_id", "vec_id")
        .distinct()
        .count()
    )
    return results.withColumn(
        "sample_recall", lit(hits / len(ground_truth) if len(ground_truth) else 1.0)
    )
