"""Cluster near-duplicate documents with an exact Jaccard self-join of their shingle sets.

See :mod:`relaylens.llm.segments` for the candidate filter. Spark applies it in four steps:

1. Texts are deduplicated and hash-partitioned into batches. Each batch emits its segment subset
   counts once and receives the corpus-wide frequency of each subset.
2. Each set allocates its probes to its rarest subsets. All sets rank subsets the same way, so similar
   sets probe a common one. A set that probes no shared subset has no match; this prunes most sets.
3. Sets that probe the same subsets form a group. Groups are split into tiles of bounded size, each
   including the group's most central text. Each tile is joined on its own index and verified exactly.
4. Only texts not connected to the central text are compared with the other tiles of their group.

Blocks emit component membership rather than matching pairs, so n near duplicates produce n rows.
When counting links, all tile pairs of a group are compared, and blocks emit one count per text.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from relaylens.graph.components import connected_components
from relaylens.llm.arrays import (
    factorize,
    offsets,
    list_parent_indices,
    concat_ranges,
    runs,
    hash_to_bucket,
)
from relaylens.llm.batches import (
    Batches,
    Columns,
    map_batches,
    to_utf8_bytes,
    rebatch_by_key,
)
from relaylens.llm.frames import join_details, unique_column_name, text_digest
from relaylens.llm.segments import (
    SegmentPartition,
    Similarity,
    find_component_roots,
    count_similar_texts,
    shingle_sets,
)
from relaylens.llm.words import WORD
from relaylens.operators.joins import lookup_join, union_by_name
from relaylens.operators.ranking import top_per_key
from relaylens.storage.scratch import materialize, materialize_with_metrics

_BATCH_BYTES = 2 << 20
_BATCHES_PER_BUCKET = 4
# Fixed cost per text on top of its bytes or shingles, so batches and tiles of tiny texts stay bounded too.
_TEXT_OVERHEAD = 100
# Rounds of merging each group into that of its smallest member, so near duplicates shuffle once, not per subset.
_MERGES = 2


def _deduplicate_texts(texts: pa.Table) -> pa.Table:
    """Deduplicate by text, keeping the smallest doc_id."""
    distinct = texts.group_by("text", use_threads=False).aggregate([("doc_id", "min")])
    return pa.table({"text": distinct["text"], "doc_id": distinct["doc_id_min"]})


def _deduplicate_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _deduplicate_texts(pa.table(batch)).to_batches()


def _pack_subset_counts(
    key: str, keys: np.ndarray, subsets: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Return one row per run of equal ``keys``, packing its 8-byte subsets and counts into binary columns."""
    starts, lengths = runs(keys)
    byte_offsets = pa.py_buffer((8 * offsets(lengths)).astype(np.int32))
    columns = {
        name: pa.Array.from_buffers(
            pa.binary(), len(starts), [None, byte_offsets, pa.py_buffer(values)]
        )
        for name, values in (("subsets", subsets), ("counts", counts))
    }
    return pa.table({key: keys[starts], **columns})


def _unpack_subset_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    subsets, counts = (
        b"".join(rows[name].to_pylist()) for name in ("subsets", "counts")
    )
    return np.frombuffer(subsets, np.uint64), np.frombuffer(counts, np.int64)


def _count_batch_subsets(
    texts: pa.Table, similarity: Similarity, num_buckets: int
) -> pa.Table:
    """Count the sets containing each subset in one batch, keyed by the bucket that aggregates the subset."""
    sets = shingle_sets(to_utf8_bytes(texts["text"].unique()), similarity.shingle_words)
    subsets = np.sort(SegmentPartition(*sets, similarity).subsets)
    starts, counts = runs(subsets)
    partial_counts = _pack_subset_counts(
        "bucket", hash_to_bucket(subsets[starts], num_buckets), subsets[starts], counts
    )
    return partial_counts.append_column(
        "batch", pa.repeat(texts["batch"][0], len(partial_counts))
    )


def _merge_subset_counts(reports: pa.Table) -> pa.Table:
    """Sum one bucket's partial counts and return each batch's shared subsets with their global counts."""
    subsets, counts = _unpack_subset_counts(reports)
    batch_ids = np.repeat(
        reports["batch"].to_numpy(),
        pc.binary_length(reports["subsets"]).to_numpy() // 8,
    )
    subset_codes = factorize(subsets)
    totals = np.bincount(subset_codes, counts).astype(np.int64)[subset_codes]
    return _pack_subset_counts(
        "batch", batch_ids[totals > 1], subsets[totals > 1], totals[totals > 1]
    )


def _allocate_probes(
    texts: pa.Table, global_counts: pa.Table, similarity: Similarity
) -> pa.Table:
    """Assign a node id to each set in one batch and list the shared subsets it probes."""
    batch_id = texts["batch"][0].as_py()
    texts = _deduplicate_texts(texts).sort_by("text")
    encoded = to_utf8_bytes(texts["text"])
    shingles, sizes = shingle_sets(encoded, similarity.shingle_words)
    partition = SegmentPartition(shingles, sizes, similarity)

    shared_subsets, totals = _unpack_subset_counts(global_counts)
    frequency = np.append(totals, 0)[
        pc.index_in(partition.subsets, pa.array(shared_subsets))
        .fill_null(-1)
        .to_numpy()
    ]
    slot = list_parent_indices(partition.segments)
    shared_idx = np.flatnonzero(frequency)
    shared_idx = shared_idx[np.lexsort((frequency[shared_idx], slot[shared_idx]))]
    shared_per_slot = np.bincount(slot[shared_idx], minlength=len(partition.owner))
    remaining_probes = partition.probes - (partition.segments - shared_per_slot)
    probe_idx = shared_idx[
        concat_ranges(0, shared_per_slot) < remaining_probes[slot[shared_idx]]
    ]

    text_idx = partition.owner[slot[probe_idx]]
    resident = partition.resident[slot[probe_idx]]
    probes_per_text = np.bincount(text_idx, minlength=len(texts))
    probes = pa.StructArray.from_arrays(
        [partition.subsets[probe_idx].view(np.int64), resident], ["subset", "resident"]
    )
    centrality = np.bincount(
        text_idx,
        resident * np.log(frequency[probe_idx]) / partition.probes[slot[probe_idx]],
        len(texts),
    )
    return pa.table(
        {
            "node": (batch_id << 32) + np.arange(len(texts)),
            "digest": [sha256(text).digest() for text in encoded],
            "doc_id": texts["doc_id"],
            "n_shingles": sizes,
            "centrality": centrality.astype(float),
            "probes": pa.ListArray.from_arrays(offsets(probes_per_text), probes),
            "text": pc.if_else(probes_per_text > 0, texts["text"], None),
        }
    )


def _build_probe_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Materialize the :func:`_allocate_probes` row for each distinct text, shuffling the texts only once."""
    [[total_bytes]] = texts.agg(F.sum(octet_length("text") + _TEXT_OVERHEAD)).collect()
    num_batches = (total_bytes or 0) // _BATCH_BYTES + 1
    num_buckets = num_batches // _BATCHES_PER_BUCKET + 1
    batches = (
        texts.mapInArrow(_deduplicate_batches, "text string, doc_id long")
        .withColumn("batch", pmod(xxhash64("text"), lit(num_batches)))
        .repartition(num_batches, "batch")
        .groupBy("batch")
    )

    def count_subsets(batch: pa.Table) -> pa.Table:
        return _count_batch_subsets(batch, similarity, num_buckets)

    def allocate_probes(batch: pa.Table, global_counts: pa.Table) -> pa.Table:
        return _allocate_probes(batch, global_counts, similarity)

    global_counts = (
        batches.applyInArrow(
            count_subsets, "bucket long, subsets binary, counts binary, batch long"
        )
        .groupBy("bucket")
        .applyInArrow(_merge_subset_counts, "batch long, subsets binary, counts binary")
    )
    schema = """node long, digest binary, doc_id long, n_shingles long, centrality double,
        probes array<struct<subset: long, resident: boolean>>, text string"""
    return materialize(
        batches.cogroup(global_counts.groupBy("batch")).applyInArrow(
            allocate_probes, schema
        )
    )


def _group_members(probe_sets: DataFrame) -> DataFrame:
    """Materialize (group, node, weight, centrality) rows. Sets that probe the same subset share a group."""
    weight = (col("n_shingles") + _TEXT_OVERHEAD).alias("weight")
    probes = probe_sets.select("node", inline("probes"))
    subset_groups = (
        probes.groupBy("subset")
        .agg(
            F.min(when(col("resident"), col("node"))).alias("group"),
            count("*").alias("sets"),
        )
        .filter("sets > 1 AND group IS NOT NULL")
    )
    members = materialize(
        lookup_join(probes, subset_groups, "subset", how="inner")
        .select("group", "node")
        .distinct()
    )
    parents = members.groupBy("node").agg(F.min("group")).toDF("group", "parent")
    for _ in range(_MERGES):
        members = lookup_join(members, parents, "group", how="inner").selectExpr(
            "parent AS group", "node"
        )
    return materialize(
        members.distinct().join(probe_sets.select("node", weight, "centrality"), "node")
    )


def _connect_blocks(batches: Batches, similarity: Similarity) -> Iterator[Columns]:
    """Yield each row's component ``root`` within its block, and whether that root is the block's first row."""
    for blocks in rebatch_by_key(batches, "block", 1 << 20):
        texts, linked = to_utf8_bytes(blocks["text"]), np.asarray(blocks["linked"])
        starts, counts = runs(blocks["block"].to_numpy(), blocks["group"].to_numpy())
        root_idx = np.concatenate(
            [
                find_component_roots(texts[start:end], linked[start:end], similarity)
                for start, end in zip(starts, starts + counts)
            ]
        )
        root = blocks["node"].take(np.repeat(starts, counts) + root_idx)
        yield {
            **{name: blocks[name] for name in ("group", "node", "weight")},
            "root": root,
            "linked": root_idx == 0,
        }


def _join_blocks(
    assignments: DataFrame, probe_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Look up the texts for (group, block, node, weight, linked) rows and self-join each block in one task."""
    texts = probe_sets.filter("text IS NOT NULL").select("node", "text", "centrality")
    blocks = (
        assignments.select("group", "block", "node", "weight", "linked")
        .join(texts, "node")
        .repartition("block")
        .sortWithinPartitions(
            "block", "group", desc("linked"), desc("centrality"), "node"
        )
    )
    schema = "group long, node long, weight long, root long, linked boolean"
    return materialize(
        map_batches(blocks, partial(_connect_blocks, similarity=similarity), schema)
    )


def _tile_pairs(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign members of large groups to blocks so each unlinked text shares a block with every other member.

    Unlinked texts fill a group's first tiles, and linked texts the rest. A block is a pair of tiles.
    """
    tile_counts = members.groupBy("group").agg(
        expr(f"ceil(sum(if(linked, 0, weight)) / {tile_shingles}) AS loose"),
        expr(f"ceil(sum(if(linked, weight, 0)) / {tile_shingles}) AS firm"),
    )
    return (
        lookup_join(members, tile_counts.filter("loose > 0"), "group", how="inner")
        .withColumn(
            "tile",
            expr(
                "if(linked, loose + pmod(xxhash64(node), firm), pmod(xxhash64(node), loose))"
            ),
        )
        .withColumn(
            "other", expr("explode(sequence(0L, loose + if(linked, 0, firm) - 1))")
        )
        .filter("other != tile")
        .withColumn(
            "block",
            xxhash64("group", least("tile", "other"), greatest("tile", "other")),
        )
    )


def _build_edges(
    probe_sets: DataFrame,
    members: DataFrame,
    similarity: Similarity,
    tile_shingles: int,
) -> DataFrame:
    """Build (src, dst) edges with the same connected components as the full similarity graph."""
    groups, metrics = materialize_with_metrics(
        members.groupBy("group").agg(
            ceil(F.sum("weight") / tile_shingles).alias("tiles"),
            max_by("node", "centrality").alias("centre"),
        ),
        tiles=F.max("tiles"),
    )
    assignments = (
        lookup_join(members, groups, "group", how="inner")
        .withColumn("linked", expr("node = centre"))
        .withColumn(
            "tile",
            expr(
                "explode(if(linked, sequence(0L, tiles - 1), array(pmod(xxhash64(node), tiles))))"
            ),
        )
        .withColumn("block", xxhash64("group", "tile"))
    )
    joined = _join_blocks(assignments, probe_sets, similarity)
    if (metrics["tiles"] or 1) > 1:
        large_groups = lookup_join(
            joined, groups.filter("tiles > 1").select("group"), "group", how="inner"
        )
        joined = union_by_name(
            joined,
            _join_blocks(
                _tile_pairs(large_groups.drop("root").distinct(), tile_shingles),
                probe_sets,
                similarity,
            ),
        )
    return joined.filter("node != root").selectExpr("node AS src", "root AS dst")


def _count_block_links(batches: Batches, similarity: Similarity) -> Iterator[Columns]:
    for blocks in rebatch_by_key(batches, "block", 1 << 20):
        counts = []
        for start, length in zip(
            *runs(blocks["block"].to_numpy(), blocks["group"].to_numpy())
        ):
            block = blocks.slice(start, length)
            tile, other_tile, copies = (
                block[name].to_numpy() for name in ("tile", "other", "copies")
            )
            # One tile of the pair may be empty, leaving nothing to compare the other against.
            num_probe_rows = (
                np.count_nonzero(tile == tile[0]) if tile[-1] == other_tile[0] else 0
            )
            counts.append(
                count_similar_texts(
                    to_utf8_bytes(block["text"]),
                    copies,
                    num_probe_rows,
                    block["earlier"],
                    similarity,
                )
            )
        yield {"node": blocks["node"], "n_links": np.concatenate(counts)}


def _count_node_links(
    probe_sets: DataFrame,
    members: DataFrame,
    similarity: Similarity,
    tile_shingles: int,
) -> DataFrame:
    """Compute ``n_links`` per node, weighted by ``copies``. Each pair counts only in the first group it shares."""
    tile_counts = members.groupBy("group").agg(
        ceil(F.sum("weight") / tile_shingles).alias("tiles")
    )
    blocks = (
        lookup_join(members, tile_counts, "group")
        .join(
            members.groupBy("node").agg(collect_list("group").alias("groups")), "node"
        )
        .join(probe_sets.select("node", "text", "copies"), "node")
        .withColumn("earlier", F.filter("groups", lambda group: group < col("group")))
        .withColumn("tile", expr("pmod(xxhash64(node), tiles)"))
        .withColumn("other", expr("explode(sequence(0L, tiles - 1))"))
        .withColumn(
            "block",
            xxhash64("group", least("tile", "other"), greatest("tile", "other")),
        )
        .select("block", "group", "tile", "other", "node", "text", "copies", "earlier")
        .repartition("block")
        .sortWithinPartitions("block", "group", "tile")
    )
    near_dup_links = map_batches(
        blocks,
        partial(_count_block_links, similarity=similarity),
        "node long, n_links long",
    )
    exact_dup_links = probe_sets.selectExpr("node", "copies - 1 AS n_links")
    return (
        union_by_name(near_dup_links, exact_dup_links)
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _cluster_texts(
    texts: DataFrame,
    shingle_words: int,
    threshold: float,
    tile_shingles: int,
    count_links: bool = False,
) -> DataFrame:
    """Return n_shingles and component_id per non-blank text ``digest``; ``leads`` marks cluster representatives."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle has at least one word, and the threshold lies above 0 and up to 1"
        )
    similarity = Similarity(shingle_words, Fraction(threshold).limit_denominator(10**6))
    texts = texts.toDF("doc_id", "text").filter("text IS NOT NULL")
    probe_sets = _build_probe_sets(texts, similarity)
    group_members = _group_members(probe_sets)
    labels = connected_components(
        materialize(
            _build_edges(
                probe_sets, group_members, similarity, tile_shingles
            ).distinct()
        )
    )
    members = materialize(
        labels.join(probe_sets.select("node", "doc_id", "digest"), "node")
    )
    first_doc = F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias("first")
    representatives = lookup_join(
        members, members.groupBy("label").agg(first_doc), "label"
    ).select("node", "first")
    if count_links:
        copy_counts = materialize(
            texts.groupBy(text_digest(col("text"))).count().toDF("digest", "copies")
        )
        probe_sets = probe_sets.join(
            _count_node_links(
                probe_sets.join(copy_counts, "digest"),
                group_members,
                similarity,
                tile_shingles,
            ),
            "node",
        )
    return (
        probe_sets.filter("n_shingles > 0")
        .join(representatives, "node", "left")
        .selectExpr(
            "digest",
            "n_shingles",
            "coalesce(first.doc_id, doc_id) AS component_id",
            "coalesce(first.digest = digest, true) AS leads",
            *(["n_links"] if count_links else []),
        )
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_shingles: int = 150_000,
    count_links: bool = False,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest integer id in the document's connected component.

    Each document is represented by its distinct shingles of ``shingle_words`` words, with A-Z lower-cased;
    a shorter text is one shingle. Two documents are linked if their Jaccard similarity is at least
    ``threshold``. ``tile_shingles`` bounds per-task memory and does not affect the result.
    ``count_links`` adds ``n_links``, the number of other rows linked to each row. This verifies every
    linked pair of distinct texts, so runtime is quadratic in the size of a near-duplicate group.

    Output columns overwrite existing ones of the same name; other columns pass through. A null or blank
    text has no shingles and forms a singleton cluster. Texts are never truncated. Each row is treated as
    a document: duplicate rows get the same result, and sharing an id does not link rows. Rows with null
    ids are linked as usual but never supply the cluster id. Empty input returns an empty DataFrame.
    """
    doc_id = col(id_col).cast("long")
    text = col(text_col)
    clusters = _cluster_texts(
        docs.select(doc_id, text), shingle_words, threshold, tile_shingles, count_links
    )
    docs, added_cols = join_details(
        docs, clusters.drop("leads"), digest=text_digest(text)
    )
    defaults = {"n_shingles": lit(0), "component_id": doc_id, "n_links": lit(0)}
    return docs.withColumns(
        {name: coalesce(added_cols[name], defaults[name]) for name in added_cols}
    ).drop(*added_cols.values())


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_shingles: int = 150_000,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from :func:`cluster_near_duplicates`.

    Null ids sort last, and duplicate rows are reduced to one. All null and blank texts are kept, since
    they match nothing. The output has the same columns as ``docs``.
    """
    doc_id = col(id_col).cast("long")
    text = col(text_col)
    clusters = _cluster_texts(
        docs.select(doc_id, text), shingle_words, threshold, tile_shingles
    )
    digest_col = unique_column_name(docs, "digest")
    rank_col = unique_column_name(docs, "place")
    has_words = coalesce(text.rlike(WORD), lit(False))
    hashed_docs = docs.filter(has_words).withColumn(digest_col, text_digest(text))
    distinct_docs = top_per_key(
        hashed_docs, [digest_col], [doc_id.asc_nulls_last()], 1, rank_col
    )
    representatives = distinct_docs.join(
        clusters.filter("NOT leads").select(col("digest").alias(digest_col)),
        digest_col,
        "left_anti",
    )
    return representatives.drop(digest_col, rank_col).union(docs.filter(~has_words))
