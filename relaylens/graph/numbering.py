"""Map node keys to integer IDs, so shuffles move 8 bytes per key instead of 64."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    explode,
    lit,
    monotonically_increasing_id,
    shiftright,
    xxhash64,
)

from relaylens.operators.joins import lookup_join
from relaylens.storage.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class IndexedGraph:
    """Materialized ``nodes`` (key, node) and ``edges`` (src, dst). Each key has a unique node ID."""

    nodes: DataFrame
    edges: DataFrame

    def with_key(self, rows: DataFrame, node: str, key: str) -> DataFrame:
        """Replace the ID column ``node`` with a column ``key`` that holds the original keys."""
        return lookup_join(rows, self.nodes.toDF(key, node), node).drop(node)

    def name_groups(
        self, labels: DataFrame, group_id_col: str, group_size_col: str
    ) -> DataFrame:
        """Given (node, label) rows, return each ``key`` with its group's smallest key and size."""
        members = materialize(self.with_key(labels, "node", "key"))
        groups = members.groupBy("label").agg(
            F.min("key").alias(group_id_col), count("*").alias(group_size_col)
        )
        return lookup_join(members, groups, "label").drop("label")


def _distinct_node_keys(edges: DataFrame, source: str, destination: str) -> DataFrame:
    return edges.select(explode(array(source, destination)).alias("key")).distinct()


def _hashed(key: str, seed: int) -> Column:
    # Reserve one bit so that algorithms can double the IDs without overflow.
    return shiftright(xxhash64(lit(seed), key), 1)


def index_nodes_by_hash(
    edges: DataFrame, source: str, destination: str
) -> IndexedGraph:
    """Assign IDs to the endpoints of materialized ``edges`` by hashing their keys, which avoids a join.

    IDs are deterministic across runs. A hash collision triggers a retry with the next seed.
    """
    seed = 0
    while True:
        nodes, metrics = materialize_with_metrics(
            _distinct_node_keys(edges, source, destination).withColumn(
                "node", _hashed("key", seed)
            ),
            collisions=count("*") - count_distinct("node"),
        )
        if not metrics["collisions"]:
            indexed_edges = edges.select(
                _hashed(source, seed), _hashed(destination, seed)
            )
            return IndexedGraph(nodes, materialize(indexed_edges.toDF("src", "dst")))
        seed += 1


def index_nodes_in_order(
    edges: DataFrame, source: str, destination: str
) -> IndexedGraph:
    """Assign IDs to the endpoints of materialized ``edges``, preserving the sort order of their keys."""
    # The keys are unique and sorted, so a retried task assigns the same IDs.
    sorted_keys = _distinct_node_keys(edges, source, destination).orderBy("key")
    nodes = materialize(sorted_keys.withColumn("node", monotonically_increasing_id()))
    indexed_edges = edges.select(source, destination)
    for key_col, id_col in ((source, "src"), (destination, "dst")):
        indexed_edges = lookup_join(indexed_edges, nodes.toDF(key_col, id_col), key_col)
    return IndexedGraph(nodes, materialize(indexed_edges.select("src", "dst")))


def both_ways(edges: DataFrame) -> DataFrame:
    """Return every (src, dst) edge together with its reverse."""
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
