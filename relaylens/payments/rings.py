"""Payment ring detection: groups of pubkeys that are mutually reachable in the payment graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_sum

from relaylens.graph.components import strongly_connected_components
from relaylens.graph.numbering import index_nodes_by_hash
from relaylens.operators.joins import lookup_join
from relaylens.storage.scratch import materialize


def payment_rings(payments: DataFrame) -> DataFrame:
    """Return each ring member with its ring id (smallest pubkey), ring size and amount paid within the ring.

    Rings are the strongly connected components of the payment graph with at least two pubkeys.
    They can indicate accounts that inflate each other's earnings.
    """
    pair_totals = materialize(
        payments.filter("payer != payee")
        .groupBy("payer", "payee")
        .agg(try_sum("msats").alias("msats"))
    )
    graph = index_nodes_by_hash(pair_totals, "payer", "payee")
    members = graph.name_groups(
        strongly_connected_components(graph.edges), "ring_id", "ring_size"
    )
    pairs_with_ring = lookup_join(
        pair_totals, members.withColumnRenamed("key", "payer"), "payer", how="inner"
    )
    payees = members.selectExpr("key AS payee", "ring_id")
    # Single-node components have no internal payments, so the inner join drops them.
    return (
        lookup_join(pairs_with_ring, payees, "payee", "ring_id", how="inner")
        .groupBy(col("payer").alias("pubkey"), "ring_id", "ring_size")
        .agg(try_sum("msats").alias("msats_within"))
    )
