"""Tests for best-fit packing: plan validity, fill ratio and lossless round trips."""

import random
from collections import defaultdict

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from relaylens.llm import jobs
from relaylens.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    find_min_cost_plan,
    pack_documents,
    training_costs,
)
from tests.helpers import to_multiset
from tests.llm.corpora import make_df


def lengths(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), n_tokens=pa.int64())


def check_fill_ratio(plan, capacities):
    """Assert that each sequence is contiguous and uses the smallest sufficient capacity, and return the fill ratio."""
    sequences = defaultdict(list)
    for row in plan:
        sequences[row.sequence_id].append(row)
    assert all(row.n_tokens == 0 for row in sequences.pop(None, []))
    for pieces in sequences.values():
        end_offset = 0
        for row in sorted(pieces, key=lambda row: row.sequence_offset):
            assert row.sequence_offset == end_offset
            end_offset += row.n_tokens
        min_capacity = min(
            capacity for capacity in capacities if capacity >= end_offset
        )
        assert {(row.sequence_tokens, row.capacity) for row in pieces} == {
            (end_offset, min_capacity)
        }
    return sum(row.n_tokens for row in plan) / sum(
        pieces[0].capacity for pieces in sequences.values()
    )


@given(st.lists(st.integers(1, 20), max_size=40))
def test_single_capacity_matches_standard_best_fit_decreasing(item_sizes):
    item_sizes = sorted(item_sizes, reverse=True)
    bin_loads = []
    for size in item_sizes:
        best_load = max((load for load in bin_loads if load + size <= 20), default=None)
        if best_load is None:
            bin_loads.append(size)
        else:
            bin_loads[bin_loads.index(best_load)] += size
    assert best_fit_decreasing(item_sizes, {20: 1.0})[2] == bin_loads


def test_selects_lowest_cost_capacity_and_downsizes_bins():
    assert best_fit_decreasing([5] * 8, {10: 10, 20: 30})[2] == [10] * 4
    assert find_min_cost_plan([6, 6, 6], {10: 10, 20: 21})[3].tolist() == [20]
    assert find_min_cost_plan([12, 11, 11], {12: 13, 20: 20})[3].tolist() == [
        12,
        12,
        12,
    ]


def test_packs_every_sample_document_token_exactly_once(spark, large_dir):
    plan = jobs.best_fit_packing(spark, large_dir).collect()
    token_counts = defaultdict(int)
    for row in sorted(plan, key=lambda row: row.piece):
        assert row.doc_offset == token_counts[row.doc_id] == 8192 * row.piece
        token_counts[row.doc_id] += row.n_tokens
    docs = jobs.read_table(spark, large_dir, "documents").collect()
    assert token_counts == {row.doc_id: len(row.text.encode().split()) for row in docs}
    assert check_fill_ratio(plan, training_costs()) > 0.99


def test_handles_edge_cases_and_many_duplicate_rows(spark):
    rows = [(1, 3)] * 300 + [(None, 5), (None, None), (2, 0), (3, -1), (4, 35)]
    docs = lengths(spark, rows).withColumns(
        dict.fromkeys(["id", "row", "piece", "shard"], lit("own"))
    )
    plan = pack_documents(docs, {4: 5, 16: 17}, shard_pieces=50).collect()
    check_fill_ratio(plan, [4, 16])
    expected = [(1, 3)] * 300 + [
        (None, 5),
        (None, 0),
        (2, 0),
        (3, 0),
        (4, 16),
        (4, 16),
        (4, 3),
    ]
    assert to_multiset((row.doc_id, row.n_tokens) for row in plan) == to_multiset(
        expected
    )
    assert len({row.sequence_id >> 32 for row in plan if row.doc_id == 1}) == 7
    assert pack_documents(lengths(spark, [])).count() == 0


def test_packing_round_trips_and_is_independent_of_partitioning(spark):
    rng = random.Random(11)
    tokens = {
        doc_id: [rng.randrange(1, 99) for _ in range(rng.randrange(1, 90))]
        for doc_id in range(200)
    }
    docs = make_df(
        spark, tokens.items(), doc_id=pa.int64(), token_ids=pa.list_(pa.int32())
    )
    docs, costs = docs.withColumn("n_tokens", F.size("token_ids")), training_costs(
        [16, 32, 64], 2, 256
    )
    plan = pack_documents(docs, costs, shard_pieces=60)
    reconstructed = defaultdict(list)
    assert to_multiset(plan) == to_multiset(
        pack_documents(docs.repartition(7), costs, shard_pieces=60)
    )
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(plan, docs).collect()
    }
    for row in plan.orderBy("piece").collect():
        reconstructed[row.doc_id] += sequences[row.sequence_id][
            row.sequence_offset : row.sequence_offset + row.n_tokens
        ]
        assert sequences[row.sequence_id][row.sequence_tokens :] == [0] * (
            row.capacity - row.sequence_tokens
        )
    assert reconstructed == tokens
