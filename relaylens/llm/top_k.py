"""Exact top-k inner product search using norm buckets, based on LEMP (Teflioudi, Gemulla and Mykytiuk, SIGMOD 2015).

An inner product is the product of the two norms and the cosine similarity. Vectors are therefore
range-partitioned by norm into shards, and each shard is split into buckets. The largest-norm vectors
give each query an initial score threshold. For each bucket, that becomes a *local threshold*: the
cosine similarity that the bucket's largest-norm vector would need to reach the score threshold.

- Above 1, the bucket is skipped. A query is not routed to a shard that has only such buckets.
- If it is high, candidates are pruned using bounds on each of the query's largest coordinates.
- Otherwise, candidates are pruned by norm.

The remaining candidates are scored exactly, which raises the score threshold for the next bucket.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    sequence,
    size,
    spark_partition_id,
)
from pyspark.sql.types import IntegralType

from relaylens.llm.batches import Batches, Columns, add_columns
from relaylens.llm.frames import broadcast_if_small
from relaylens.llm.vectors import (
    ELEMENTS_PER_SHARD,
    TopKAccumulator,
    to_padded_matrix,
    deduplicate_queries,
    paired_inner_products,
    iter_query_blocks,
    search_shards,
    select_valid_vectors,
)
from relaylens.storage.scratch import materialize_with_metrics

# A bucket ends where the norm drops below this fraction of its largest norm, subject to these row limits.
_BUCKET_SHARE = 0.9
_FEWEST_ROWS = 32
_MOST_ROWS = 1024
_FOCUS_COORDINATES = 4
# Relative tolerance for pruning bounds, well above any floating-point rounding error.
_PRUNING_MARGIN = 1e-7


def _normalize_vectors(vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return np.clip(vectors / np.where(norms > 0, norms, 1)[:, None], -1, 1)


class _Bucket:
    """Vectors with similar norms, sorted by descending norm."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, norms: np.ndarray) -> None:
        self.ids = ids
        self.vectors = vectors
        self.lengths = norms
        self._by_coordinate = _normalize_vectors(vectors, norms).T.copy()

    def by_length(self, unit_queries: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Prune by norm, then return a mask of the vectors whose projection onto each query meets its threshold."""
        candidates = slice(np.count_nonzero(self.lengths >= thresholds.min()))
        return (
            unit_queries @ self._by_coordinate[:, candidates] * self.lengths[candidates]
            >= thresholds[:, None]
        )

    def by_coordinates(
        self, unit_queries: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the vectors within each query's angular bounds on its focus coordinates."""
        max_angle = np.arccos(np.minimum(thresholds / self.lengths[0], 1))[:, None]
        feasible = self.lengths >= thresholds[:, None]
        for focus_idx in np.argsort(-np.abs(unit_queries))[:, :_FOCUS_COORDINATES].T:
            angle = np.arccos(
                np.take_along_axis(unit_queries, focus_idx[:, None], axis=1)
            )
            coordinates = self._by_coordinate[focus_idx]
            feasible &= (
                coordinates
                >= np.cos(np.minimum(angle + max_angle, np.pi)) - _PRUNING_MARGIN
            )
            feasible &= (
                coordinates
                <= np.cos(np.maximum(angle - max_angle, 0)) + _PRUNING_MARGIN
            )
        return feasible

    def products(
        self,
        queries: np.ndarray,
        norms: np.ndarray,
        query_idx: np.ndarray,
        row_idx: np.ndarray,
    ) -> np.ndarray:
        """Compute exact inner products for (query, vector) pairs, clamping integer results to the int64 range."""
        products = paired_inner_products(queries, query_idx, self.vectors, row_idx)
        if products.dtype == np.int64:
            for pair in np.flatnonzero(
                norms[query_idx] * self.lengths[row_idx] >= 2.0**62
            ):
                exact_product = queries[query_idx[pair]].astype(object) @ self.vectors[
                    row_idx[pair]
                ].astype(object)
                products[pair] = min(max(exact_product, -(1 << 63)), (1 << 63) - 1)
        return products


class _NormBuckets:
    """An index over one shard's (id, vector, length) rows, bucketed by descending norm."""

    def __init__(
        self,
        rows: pa.RecordBatch | pa.Table,
        width: int,
        k: int,
        coordinates_from: float,
    ) -> None:
        rows = rows.sort_by([("length", "descending"), ("id", "ascending")])
        ids = rows["id"].to_numpy()
        vectors = to_padded_matrix(rows["vector"], width)
        norms = rows["length"].to_numpy()
        self._width = width
        self._k = k
        self._coordinates_from = coordinates_from
        self._buckets = []
        start = 0
        while start < len(ids):
            num_similar = np.count_nonzero(
                norms[start : start + _MOST_ROWS] >= _BUCKET_SHARE * norms[start]
            )
            bucket_slice = slice(start, start + max(num_similar, _FEWEST_ROWS))
            self._buckets.append(
                _Bucket(ids[bucket_slice], vectors[bucket_slice], norms[bucket_slice])
            )
            start = bucket_slice.stop

    def search(self, block: pa.RecordBatch) -> TopKAccumulator:
        """Return the top-k candidates that score at least ``floor`` for each (id, vector, length, floor) query."""
        queries = to_padded_matrix(block["vector"], self._width)
        norms = block["length"].to_numpy()
        unit_queries = _normalize_vectors(queries, norms)
        top_k = TopKAccumulator(block["id"].to_numpy(), self._k, queries.dtype)
        top_k.floor[:] = block["floor"].to_numpy()
        for bucket in self._buckets:
            max_norm = bucket.lengths[0]
            thresholds = (
                top_k.floor / np.where(norms > 0, norms, 1) - _PRUNING_MARGIN * max_norm
            )
            reachable = thresholds <= max_norm
            if not reachable.any():
                break
            use_coords = thresholds > self._coordinates_from * max_norm
            for mask, prune in (
                (reachable & use_coords, bucket.by_coordinates),
                (reachable & ~use_coords, bucket.by_length),
            ):
                if mask.any():
                    query_idx, row_idx = np.nonzero(
                        prune(unit_queries[mask], thresholds[mask])
                    )
                    query_idx = np.flatnonzero(mask)[query_idx]
                    top_k.offer(
                        query_idx,
                        bucket.ids[row_idx],
                        bucket.products(queries, norms, query_idx, row_idx),
                    )
        return top_k


def _compute_initial_thresholds(
    batches: Batches, longest: _NormBuckets
) -> Iterator[Columns]:
    for block in iter_query_blocks(batches):
        yield {"floor": longest.search(block).floor}


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    coordinates_from: float = 0.8,
    shard_numbers: int = ELEMENTS_PER_SHARD,
) -> DataFrame:
    """Return up to ``k`` largest inner products per query as (query_id, rank, vec_id, score) rows.

    Scores are exact longs if both inputs hold integers, and doubles otherwise. Ties are broken by
    ascending id, and candidates with the query's own id are excluded. Coordinate-based pruning is
    used when the local threshold exceeds ``coordinates_from``, and each task holds about
    ``shard_numbers`` vector elements. Neither setting affects the result.

    Rows with a null id, a null vector, or a null or non-finite element are dropped. Vectors with fewer
    dimensions are zero-padded. Duplicate candidates are ranked separately, while queries are
    deduplicated by id, keeping the smallest vector. Other columns are not read. If either input is
    empty, the result is empty.
    """
    if k < 1 or coordinates_from < 0:
        raise ValueError("k is at least 1, and coordinates_from is not negative")
    input_types = [
        df.select(vector_col).schema[0].dataType.elementType
        for df in (queries, vectors)
    ]
    element_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in input_types)
        else "double"
    )
    norm = expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))")
    candidates = select_valid_vectors(
        vectors, id_col, vector_col, element_type
    ).withColumn("length", norm)
    queries, query_metrics = materialize_with_metrics(
        deduplicate_queries(
            select_valid_vectors(queries, id_col, vector_col, element_type)
        ).withColumn("length", norm),
        width=F.max(size("vector")),
    )
    num_rows, width = candidates.agg(count("*"), F.max(size("vector"))).first()
    width = max(width or 1, query_metrics["width"] or 1)

    norm_order = [desc("length"), "id"]
    candidates, shard_metrics = materialize_with_metrics(
        candidates.repartitionByRange(
            num_rows * width // shard_numbers + 1, *norm_order
        ).withColumn("shard", spark_partition_id()),
        last_shard=coalesce(F.max("shard"), lit(0)),
    )
    build_index = partial(
        _NormBuckets, width=width, k=k, coordinates_from=coordinates_from
    )
    seed_index = build_index(
        candidates.orderBy(*norm_order)
        .limit(min(_MOST_ROWS, shard_numbers // width) + k)
        .toArrow()
    )
    inputs = {
        **{name: col(name) for name in queries.columns},
        "floor": lit(float("-inf")),
    }
    queries = add_columns(
        queries,
        partial(_compute_initial_thresholds, longest=seed_index),
        "floor double",
        **inputs,
    )

    routed_queries = (
        queries.withColumn(
            "shard", explode(sequence(lit(0), lit(shard_metrics["last_shard"])))
        )
        .join(
            broadcast_if_small(
                candidates.groupBy("shard").agg(F.max("length").alias("longest"))
            ),
            "shard",
        )
        .filter(col("length") * col("longest") * (1 + _PRUNING_MARGIN) >= col("floor"))
        .drop("longest")
    )
    return search_shards(
        candidates,
        routed_queries,
        shard_metrics["last_shard"] + 1,
        build_index,
        k,
        element_type,
    )
