"""Pack documents into training sequences of several allowed lengths, using best-fit bin packing.

Only ids and lengths are shuffled. Pieces are hash-partitioned into shards of bounded size. Each
shard has a representative length distribution, so it packs as tightly as the full corpus would.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from relaylens.llm.batches import Batches, Columns, map_batches, rebatch_by_key
from relaylens.operators.joins import lookup_join, union_by_name
from relaylens.storage.scratch import materialize_with_metrics

_PIECE_COLUMNS = ("id", "piece", "doc_offset", "n_tokens")


def training_costs(
    capacities: Sequence[int] = (512, 1024, 2048, 4096, 8192),
    overhead: int = 96,
    attention_parity: int = 32_768,
) -> dict[int, float]:
    """Return the training cost, in tokens, of each sequence length.

    The cost is the sum of the capacity, a fixed ``overhead`` and a quadratic attention term.
    ``attention_parity`` is the length at which the attention term equals the capacity.
    """
    return {
        capacity: overhead + capacity + capacity**2 / attention_parity
        for capacity in capacities
    }


def best_fit_decreasing(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack ``lengths``, given in descending order. Return each item's bin and offset, and each bin's load.

    Each item goes into the open bin with the least free space that fits it. If none fits, a new bin is
    opened with the lowest cost per token, counting only the space that the remaining items could fill.
    """
    open_bins: list[tuple[int, int]] = []
    bins, offsets, loads, remaining = [], [], [], sum(lengths)
    for length in lengths:
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            _, free_space = min(
                (cost / min(size, remaining), size)
                for size, cost in costs.items()
                if size >= length
            )
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += length
        remaining -= length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins, offsets, loads


def find_min_cost_plan(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, ...]:
    """Return the cheapest plan found: each item's bin and offset, and each bin's load and capacity.

    The size with the lowest cost per token may suit the given lengths poorly, so best fit runs once
    with each size as the minimum bin size. Each bin is then downsized to the cheapest size that fits
    its contents, and the plan with the lowest total cost is returned.
    """
    sizes, size_costs = map(np.array, zip(*sorted(costs.items())))
    plans = []
    for min_size in sizes:
        eligible_costs = {
            size: cost for size, cost in costs.items() if size >= min_size
        }
        bins, offsets, loads = map(
            np.array, best_fit_decreasing(lengths, eligible_costs)
        )
        size_indices = np.where(sizes >= loads[:, None], size_costs, np.inf).argmin(
            axis=1
        )
        plans.append(
            (
                size_costs[size_indices].sum(),
                (bins, offsets, loads, sizes[size_indices]),
            )
        )
    return min(plans, key=lambda plan: plan[0])[1]


def _pack_shards(batches: Batches, costs: Mapping[int, float]) -> Iterator[Columns]:
    for shard in rebatch_by_key(batches, "shard"):
        bins, offsets, loads, capacities = find_min_cost_plan(
            shard["n_tokens"].to_pylist(), costs
        )
        yield {
            **{name: shard[name] for name in _PIECE_COLUMNS},
            "sequence_id": (shard["shard"][0].as_py() << 32) + bins,
            "sequence_offset": offsets,
            "sequence_tokens": loads[bins],
            "capacity": capacities[bins],
        }


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    *,
    id_col: str = "doc_id",
    length_col: str = "n_tokens",
    shard_pieces: int = 10_000,
) -> DataFrame:
    """Build a plan that assigns every token to a sequence. ``costs`` maps allowed lengths to their costs.

    Only documents exceeding the maximum sequence length are split, into full pieces and a remainder.
    The result has one row per piece: the integer id, ``piece`` (zero-based), ``doc_offset``,
    ``n_tokens``, ``sequence_id``, ``sequence_offset``, and the ``sequence_tokens`` and ``capacity``
    of its sequence. ``costs`` defaults to :func:`training_costs`.

    A document with a null or non-positive length gets one row with no tokens and no sequence. Null
    ids and duplicate rows are packed normally. With unique ids, the plan does not depend on input
    partitioning, and ties are broken by the smaller id. Other columns are not read. Empty input
    produces an empty result.
    """
    costs = training_costs() if costs is None else dict(costs)
    if not costs or min(costs) < 1:
        raise ValueError("give at least one sequence length, and only positive ones")
    max_length = max(costs)
    num_pieces = expr(f"(length + {max_length - 1}) div {max_length}")
    rows, metrics = materialize_with_metrics(
        docs.select(
            col(id_col).cast("long"), greatest(col(length_col).cast("long"), lit(0))
        )
        .toDF("id", "length")
        .withColumn("row", monotonically_increasing_id()),
        pieces=coalesce(F.sum(num_pieces), lit(0)),
    )
    num_shards = metrics["pieces"] // shard_pieces + 1
    # Salt duplicate ids with the materialized row id so that they do not all hash to the same shard.
    duplicate_ids = (
        rows.groupBy("id").agg((count("*") > 1).alias("repeated")).filter("repeated")
    )
    shard_hash = xxhash64("id", "piece", when(col("repeated"), col("row")))
    sharded = (
        lookup_join(rows.filter("length > 0"), duplicate_ids, "id")
        .withColumn("piece", explode(sequence(lit(0), num_pieces.cast("int") - 1)))
        .withColumn("doc_offset", col("piece").cast("long") * max_length)
        .withColumn(
            "n_tokens", least(col("length") - col("doc_offset"), lit(max_length))
        )
        .select(*_PIECE_COLUMNS, pmod(shard_hash, lit(num_shards)).alias("shard"))
        .repartition("shard")
        .sortWithinPartitions("shard", desc("n_tokens"), "id", "piece")
    )
    schema = """id long, piece int, doc_offset long, n_tokens long,
        sequence_id long, sequence_offset long, sequence_tokens long, capacity long"""
    empty_docs = rows.filter("length = 0").selectExpr(
        "id", "0 AS piece", "0L AS doc_offset", "0L AS n_tokens"
    )
    return union_by_name(
        map_batches(sharded, partial(_pack_shards, costs=costs), schema), empty_docs
    ).withColumnRenamed("id", id_col)


def assemble_sequences(
    plan: DataFrame,
    docs: DataFrame,
    pad_id: int = 0,
    *,
    id_col: str = "doc_id",
    tokens_col: str = "token_ids",
) -> DataFrame:
    """Build the sequences in ``plan`` as ``sequence_id``, ``token_ids`` padded to capacity, and ``pieces``.

    Each piece has a ``sequence_offset``, ``n_tokens`` and ``id``, which can be used to build attention masks.
    Tokens are joined on id, so rows with the same id, including null, must have the same tokens.
    """
    tokens = (
        docs.select(col(id_col).cast("long"), tokens_col)
        .toDF("id", "tokens")
        .dropDuplicates(["id"])
    )
    piece_tokens = F.slice(
        "tokens", col("doc_offset").cast("int") + 1, col("n_tokens").cast("int")
    ).alias("tokens")
    padding = array_repeat(
        lit(pad_id), (col("capacity") - col("sequence_tokens")).cast("int")
    )
    return (
        lookup_join(
            plan.withColumnRenamed(id_col, "id").filter("n_tokens > 0"),
            tokens,
            "id",
            how="inner",
        )
        .groupBy("sequence_id", "capacity", "sequence_tokens")
        .agg(
            sort_array(
                collect_list(struct("sequence_offset", "n_tokens", "id", piece_tokens))
            ).alias("pieces")
        )
        .select(
            "sequence_id",
            concat(flatten("pieces.tokens"), padding).alias("token_ids"),
            transform("pieces", lambda piece: piece.dropFields("tokens")).alias(
                "pieces"
            ),
        )
    )
