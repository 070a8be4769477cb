"""Shared vector search utilities: input validation, sharded search and top-k accumulation."""

from collections.abc import Callable, Iterator
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, forall, lit

from relaylens.llm.arrays import concat_ranges, runs
from relaylens.llm.batches import Batches, Columns, map_batches
from relaylens.operators.joins import union_by_name
from relaylens.operators.ranking import first_per_key, top_per_key

QUERY_BLOCK_ROWS = 256
# Vector elements per shard, and elements gathered per chunk when computing paired inner products.
ELEMENTS_PER_SHARD = 1 << 21
_MAX_GATHER_ELEMENTS = 1 << 19


def select_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str, element_type: str
) -> DataFrame:
    """Return (id, vector) rows with a non-null id and only finite elements, cast to ``element_type``."""
    df = vectors.select(
        col(id_col).cast("long"), col(vector_col).cast(f"array<{element_type}>")
    ).toDF("id", "vector")
    all_finite = forall(
        "vector", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
    return df.filter(col("id").isNotNull() & all_finite)


def deduplicate_queries(queries: DataFrame) -> DataFrame:
    """Deduplicate queries by id, keeping the lexicographically smallest vector."""
    return first_per_key(queries, ["id"], ["vector"])


def to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert a list array to a matrix with one row per list, zero-padded to ``width``."""
    values = pc.list_flatten(vectors).to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def iter_query_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of at most ``QUERY_BLOCK_ROWS`` rows."""
    for batch in batches:
        for start in range(0, len(batch), QUERY_BLOCK_ROWS):
            yield batch.slice(start, QUERY_BLOCK_ROWS)


def paired_inner_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute ``left[i] @ right[j]`` for each index pair. Identical vector pairs give bit-identical results."""
    products = np.empty(len(left_idx), left.dtype)
    chunk_size = _MAX_GATHER_ELEMENTS // left.shape[1] + 1
    for start in range(0, len(left_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = (left[left_idx[chunk]] * right[right_idx[chunk]]).sum(axis=1)
    return products


class TopKAccumulator:
    """Tracks the top ``k`` scores for each query in a block, breaking ties by ascending id.

    ``floor`` holds the minimum score a candidate needs to enter each query's top k.
    """

    def __init__(self, query_ids: np.ndarray, k: int, score_type: np.dtype) -> None:
        self._query_ids, self._k = query_ids, k
        self._held = (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, score_type),
        )
        self.floor = np.full(len(query_ids), -np.inf)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge the candidates ``ids`` into the top k of the queries at ``query_idx``, excluding self-matches."""
        not_self = ids != self._query_ids[query_idx]
        query_idx, ids, scores = (
            np.append(old, new[not_self])
            for old, new in zip(self._held, (query_idx, ids, scores))
        )
        order = np.lexsort((~ids, scores, query_idx))[::-1]
        rank = concat_ranges(1, runs(query_idx[order])[1])
        kth_idx = order[rank == self._k]
        top_idx = order[rank <= self._k]
        self.floor[query_idx[kth_idx]] = np.maximum(
            self.floor[query_idx[kth_idx]], scores[kth_idx]
        )
        self._held = query_idx[top_idx], ids[top_idx], scores[top_idx]

    def columns(self) -> Columns:
        """Return the current top-k results as (query_id, vec_id, score) columns."""
        query_idx, ids, scores = self._held
        return {"query_id": self._query_ids[query_idx], "vec_id": ids, "score": scores}


class SearchableShard(Protocol):
    """A search index over the vectors of one shard."""

    def search(self, queries: pa.RecordBatch) -> TopKAccumulator:
        """Return the top-k candidates for one block of queries."""


def _search_shards(
    batches: Batches, arrange: Callable[[pa.RecordBatch], SearchableShard]
) -> Iterator[Columns]:
    current_shard = None
    vector_batches = []
    index = None
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        is_query = np.asarray(batch["is_query"])
        for start, count in zip(*runs(shard_ids, is_query)):
            if shard_ids[start] != current_shard:
                current_shard = shard_ids[start]
                vector_batches = []
                index = None
            if not is_query[start]:
                vector_batches.append(batch.slice(start, count))
            elif vector_batches:
                index = index or arrange(pa.concat_batches(vector_batches))
                for block in iter_query_blocks([batch.slice(start, count)]):
                    yield index.search(block).columns()


def rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` (query_id, vec_id, score) rows for each query, with a ``rank`` column."""
    ranked = top_per_key(candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def search_shards(
    vectors: DataFrame,
    queries: DataFrame,
    num_shards: int,
    arrange: Callable[[pa.RecordBatch], SearchableShard],
    k: int,
    score_type: str,
) -> DataFrame:
    """Search each ``shard`` of ``vectors`` with the queries routed to it, then rank the results across shards.

    A task loads one shard at a time and streams its queries in blocks, so neither input has to fit in memory.
    """
    combined = union_by_name(
        vectors.withColumn("is_query", lit(False)),
        queries.withColumn("is_query", lit(True)),
    )
    # Shards are expensive to search relative to their size, so AQE must not coalesce these partitions.
    combined = combined.repartition(2 * num_shards, "shard").sortWithinPartitions(
        "shard", "is_query"
    )
    schema = f"query_id long, vec_id long, score {score_type}"
    return rank_top_k(
        map_batches(combined, partial(_search_shards, arrange=arrange), schema), k
    )
