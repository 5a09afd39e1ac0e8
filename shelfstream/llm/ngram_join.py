"""Find groups of near-duplicate documents with an exact Jaccard self-join on word n-grams.

1. Documents with identical shingle sets are deduplicated.
2. Sets that share a signature go to the same candidate group. Most share none, so their text is not processed further.
3. Each group is split into tiles of bounded size, and each tile is joined using a prefix tree.
4. Each tile emits link counts and a spanning forest instead of pairs. The forests are merged into connected components.

Counting links requires joining every pair of blocks in a group. Finding only components is cheaper: each block is
joined with itself and a few representatives of its group, and only the sets left outside the group's largest component
are then joined with all others. A group of near duplicates is therefore shuffled roughly once.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.arrays import (
    from_lists,
    is_repeated,
    mix64,
    is_duplicate,
    to_lists,
)
from shelfstream.llm.frequencies import get_frequency_levels, count_tokens
from shelfstream.llm.identity import deduplicate_by_id
from shelfstream.llm.packed import (
    PACKED_SCHEMA,
    group_by_shard,
    partition_records,
    make_records,
    shard_count,
    unpack,
)
from shelfstream.llm.prefix_tree import PrefixTree, SetFamily
from shelfstream.llm.runtime import stage_table, select_texts
from shelfstream.llm.shingles import (
    as_fraction,
    shingle_hashes,
    shingle_sets,
    signatures,
)
from shelfstream.llm.words import chunk_batches
from shelfstream.operators.components import connected_components
from shelfstream.operators.groups import lookup_join
from shelfstream.operators.key_filters import prefiltered_anti_join, prefiltered_join
from shelfstream.session import get_shuffle_partitions
from shelfstream.sources.readers import empty_dataframe

# Approximate maximum number of sets and shingles in one block of a group. A tile holds two blocks.
BLOCK_SETS = 1_024
BLOCK_SHINGLES = 500_000
# Blocks shrink to as few as this many sets when a skewed group would otherwise leave tasks idle.
_MIN_BLOCK_SETS = 128
# Approximate number of sets replicated to all blocks of their group to connect those blocks.
_NUM_REPRESENTATIVES = 8

_SHINGLES_PER_SHARD = 4_000_000
_POSTINGS_PER_SHARD = 2_000_000
_POSTING_DTYPE = np.dtype([("signature", "<i8"), ("doc_id", "<i8"), ("shared", "?")])
_LINKED_SCHEMA = "doc_id LONG, root LONG, links LONG"


def _summarize_shingle_sets(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Compute each document's `n_shingles`, a 128-bit `digest` of its shingle set, and its `signatures`."""
    frequency_levels = count_tokens(
        texts, lambda column: shingle_hashes(column, width)[0]
    )

    def summarize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            shingles, offsets = shingle_sets(chunk["text"], width)
            signature_values, signature_offsets = signatures(
                shingles,
                offsets,
                get_frequency_levels(frequency_levels.value, shingles),
                threshold,
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": [
                        xxhash.xxh3_128_digest(shingles[start:end])
                        for start, end in pairwise(offsets)
                    ],
                    "signatures": to_lists(
                        signature_values.view(np.int64), signature_offsets
                    ),
                }
            )

    return stage_table(
        texts.mapInArrow(
            summarize,
            "doc_id LONG, n_shingles LONG, digest BINARY, signatures ARRAY<LONG>",
        )
    )


def _group_identical_sets(summaries: DataFrame) -> DataFrame:
    """Assign each document a `set_id` (the smallest id with the same non-empty set) and that set's `copies` count."""
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    documents = summaries.select(
        "doc_id", "n_shingles", F.when(is_linkable, F.col("digest")).alias("digest")
    )
    duplicate_sets = (
        documents.groupBy("digest")
        .agg(F.min("doc_id").alias("set_id"), F.count("digest").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    joined = lookup_join(
        documents, duplicate_sets, ["digest"], spread_by="doc_id", how="left"
    )
    singleton_defaults = {
        "set_id": F.coalesce("set_id", "doc_id"),
        "copies": F.coalesce("copies", F.lit(1)),
    }
    return stage_table(joined.withColumns(singleton_defaults).drop("digest"))


def _find_shared_signatures(summaries: DataFrame, expected_postings: int) -> DataFrame:
    """Return (`signature`, `doc_id`) rows for signatures that occur in more than one set."""
    num_shards = shard_count(
        summaries.sparkSession, expected_postings, _POSTINGS_PER_SHARD
    )

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signature_values, offsets = from_lists(batch["signatures"])
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
            postings = make_records(
                _POSTING_DTYPE,
                signature=signature_values,
                doc_id=doc_ids,
                shared=is_repeated(signature_values),
            )
            # A signature's own shard needs only one posting per batch, so salt the rest to spread hot signatures.
            yield partition_records(
                postings,
                mix64(signature_values + is_duplicate(signature_values) * doc_ids)
                % num_shards,
            )

    def filter_shared(shard: pa.Table) -> pa.Table:
        postings = unpack(shard["records"], _POSTING_DTYPE)
        is_shared = postings["shared"] | is_repeated(postings["signature"])
        return pa.table(
            {name: postings[name][is_shared] for name in ("signature", "doc_id")}
        )

    grouped = group_by_shard(
        summaries.select("doc_id", "signatures").mapInArrow(
            emit_postings, PACKED_SCHEMA
        ),
        num_shards,
    )
    return stage_table(
        grouped.applyInArrow(filter_shared, "signature LONG, doc_id LONG")
    )


def _assign_candidate_groups(shared: DataFrame) -> DataFrame:
    """Return (`doc_id`, `group`) rows such that sets sharing a signature share a group and each set is in few groups.

    A signature's leader is the smallest id that has it. Its group is the smallest id sharing any signature with that leader.
    """
    leaders = shared.groupBy("signature").agg(F.min("doc_id").alias("leader"))
    doc_leaders = stage_table(
        lookup_join(shared, leaders, ["signature"], "doc_id")
        .select("doc_id", "leader")
        .distinct()
    )
    leader_groups = (
        doc_leaders.groupBy("doc_id").agg(F.min("leader")).toDF("leader", "group")
    )
    return (
        lookup_join(doc_leaders, leader_groups, ["leader"], spread_by="doc_id")
        .select("doc_id", "group")
        .distinct()
    )


def _block_count(num_sets: Column, num_shingles: Column, block_sets: int) -> Column:
    return F.ceil(F.greatest(num_sets / block_sets, num_shingles / BLOCK_SHINGLES))


def _hash_to_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(block_count_col))


def _with_blocks(members: DataFrame, block_sets: int) -> DataFrame:
    """Add the number of `sets` and `blocks` in each member's group."""
    num_blocks = _block_count(F.count("*"), F.sum("n_shingles"), block_sets)
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("sets"), num_blocks.alias("blocks")
    )
    return lookup_join(members, group_sizes, ["group"], spread_by="doc_id")


def _assign_all_pair_tiles(members: DataFrame) -> DataFrame:
    """Assign each set to a `block` that is joined with every block of its group, from `first` to `last`."""
    return members.withColumns(
        {
            "block": _hash_to_block("blocks"),
            "first": F.lit(0),
            "last": F.col("blocks") - 1,
        }
    )


def _assign_within_block_tiles(members: DataFrame) -> DataFrame:
    is_representative = (
        F.pmod(F.xxhash64("group", "doc_id"), F.col("sets")) < _NUM_REPRESENTATIVES
    )
    target_blocks = F.when(
        is_representative, F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(F.array(_hash_to_block("blocks")))
    return members.withColumn("block", F.explode(target_blocks)).withColumns(
        dict.fromkeys(["first", "last"], F.col("block"))
    )


def _assign_unmatched_tiles(
    members: DataFrame, components: DataFrame, block_sets: int
) -> DataFrame:
    """Assign sets outside a group's largest component to its first blocks, which are joined with all of its blocks."""
    labeled = members.filter(F.col("blocks") > 1).join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    )
    labeled = labeled.withColumn("component", F.coalesce("component", "doc_id"))
    component_sizes = labeled.groupBy("group", "component").agg(
        F.count("*").alias("sets"), F.sum("n_shingles").alias("shingles")
    )
    largest = F.max(F.struct("sets", "shingles", "component"))
    layouts = component_sizes.groupBy("group").agg(
        largest["component"].alias("core"),
        _block_count(largest["sets"], largest["shingles"], block_sets).alias(
            "core_blocks"
        ),
        _block_count(
            F.sum("sets") - largest["sets"],
            F.sum("shingles") - largest["shingles"],
            block_sets,
        ).alias("strays"),
    )
    is_unmatched = F.col("component") != F.col("core")
    unmatched_blocks = F.col("strays")
    assignment = {
        "block": F.when(is_unmatched, _hash_to_block("strays")).otherwise(
            unmatched_blocks + _hash_to_block("core_blocks")
        ),
        "first": F.lit(0),
        "last": unmatched_blocks
        + F.when(is_unmatched, F.col("core_blocks")).otherwise(0)
        - 1,
    }
    return lookup_join(
        labeled, layouts.filter(unmatched_blocks > 0), ["group"], spread_by="doc_id"
    ).withColumns(assignment)


def _tiles(
    texts: DataFrame, seats: DataFrame, width: int, count_links: bool
) -> DataFrame:
    """Replicate each set's `shingles` to every block pair (`low`, `high`) covered by its block assignments in `seats`."""

    def add_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            shingles, offsets = shingle_sets(chunk["text"], width)
            serialized_sets = pa.array(
                [shingles[start:end].tobytes() for start, end in pairwise(offsets)]
            )
            yield chunk.drop_columns("text").append_column("shingles", serialized_sets)

    assignment = F.struct(
        *[
            F.col(name).cast("long").alias(name)
            for name in ("group", "block", "first", "last")
        ]
    )
    set_assignments = seats.groupBy("doc_id", "copies").agg(
        F.sort_array(F.collect_list(assignment)).alias("seats")
    )
    schema = f"doc_id LONG, copies LONG, seats {set_assignments.schema['seats'].dataType.simpleString()}, shingles BINARY"
    return (
        prefiltered_join(texts, set_assignments, ["doc_id"])
        .mapInArrow(add_shingles, schema)
        .select("*", F.posexplode("seats").alias("rank", "seat"))
        .withColumn("other", F.explode(F.sequence("seat.first", "seat.last")))
        .select(
            "seat.group",
            F.least("seat.block", "other").alias("low"),
            F.greatest("seat.block", "other").alias("high"),
            F.slice("seats.group", 1, "rank" if count_links else 0).alias(
                "earlier_groups"
            ),
            *("seat.block", "doc_id", "copies", "shingles"),
        )
    )


def _join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the tile-local component `root` and number of `links` for each linked set in a tile.

    A pair of sets may appear in several groups. Their link is counted only in the first.
    """
    tile = tile.sort_by("doc_id")
    doc_ids, copies, blocks, low_blocks, high_blocks = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "block", "low", "high")
    )
    sets = [np.frombuffer(blob, np.uint64) for blob in tile["shingles"].to_pylist()]
    family = SetFamily(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    earlier_groups = SetFamily(*from_lists(tile["earlier_groups"]))
    roots = np.arange(len(doc_ids))
    link_counts = np.zeros(len(doc_ids), np.int64)
    tree = PrefixTree(family, np.flatnonzero(blocks == low_blocks))
    for probe, matches in tree.join(np.flatnonzero(blocks == high_blocks), threshold):
        matches = matches[(matches > probe) | (low_blocks[0] != high_blocks[0])]
        if earlier_groups.sizes[probe]:
            matches = matches[
                earlier_groups.overlaps(matches, earlier_groups[probe]) == 0
            ]
        if len(matches):
            link_counts[probe] += copies[matches].sum()
            link_counts[matches] += copies[probe]
            merged_roots = np.append(roots[matches], roots[probe])
            roots[np.isin(roots, merged_roots, kind="table")] = merged_roots.min()
    return pa.table(
        {"doc_id": doc_ids, "root": doc_ids[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _join_all_tiles(
    texts: DataFrame,
    seats: DataFrame,
    width: int,
    threshold: Fraction,
    count_links: bool,
) -> DataFrame:
    """Join all tiles, assigning each group's tiles to shards round-robin to avoid skew."""
    total_shingles = seats.select(
        F.sum(F.col("n_shingles") * (F.col("last") - F.col("first") + 1))
    ).first()[0]
    if not total_shingles:
        return empty_dataframe(texts.sparkSession, _LINKED_SCHEMA)
    num_shards = shard_count(texts.sparkSession, total_shingles, _SHINGLES_PER_SHARD)
    shard_offset = F.pmod(F.xxhash64("group"), F.lit(num_shards)) + F.shiftright(
        F.col("high") * (F.col("high") + 1), 1
    )
    tiles = _tiles(texts, seats, width, count_links).withColumn(
        "shard", (shard_offset + F.col("low")) % num_shards
    )
    grouped = group_by_shard(tiles, num_shards, "group", "low", "high")
    return stage_table(
        grouped.applyInArrow(lambda tile: _join_tile(tile, threshold), _LINKED_SCHEMA)
    )


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges.select("doc_id", "root").toDF("a", "b"))


def _link_groups(
    docs: DataFrame, width: int, threshold: Fraction, block_sets: int, count_links: bool
) -> DataFrame:
    texts = select_texts(docs)
    summaries = _summarize_shingle_sets(texts, width, threshold)
    documents = _group_identical_sets(summaries)
    duplicate_ids = documents.filter(F.col("doc_id") != F.col("set_id")).select(
        "doc_id"
    )
    distinct_sets = prefiltered_anti_join(
        summaries.filter(F.col("doc_id").isNotNull()), duplicate_ids
    )
    expected_postings = (
        documents.select(
            F.sum(1 + F.col("n_shingles") * float(1 / threshold - 1))
        ).first()[0]
        or 0
    )
    members = stage_table(
        _assign_candidate_groups(
            _find_shared_signatures(distinct_sets, expected_postings)
        ).join(documents, "doc_id")
    )
    balanced_block_sets = (
        2 * members.count() // get_shuffle_partitions(docs.sparkSession)
    )
    block_sets = min(block_sets, max(balanced_block_sets, _MIN_BLOCK_SETS))
    members = _with_blocks(members, block_sets)
    assignments = (
        _assign_all_pair_tiles(members)
        if count_links
        else _assign_within_block_tiles(members)
    )
    edges = _join_all_tiles(texts, assignments, width, threshold, count_links)
    components = _find_components(edges)
    if not count_links and not members.filter(F.col("blocks") > 1).isEmpty():
        extra_edges = _join_all_tiles(
            texts,
            _assign_unmatched_tiles(members, components, block_sets),
            width,
            threshold,
            False,
        )
        if not extra_edges.isEmpty():
            components = _find_components(edges := edges.union(extra_edges))
    component_ids = components.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    set_components = (
        lookup_join(components, component_ids, ["component"], spread_by="node")
        .join(
            edges.groupBy(F.col("doc_id").alias("node")).agg(
                F.sum("links").alias("links")
            ),
            "node",
        )
        .select(F.col("node").alias("set_id"), "component_id", "links")
    )
    groups = lookup_join(
        documents, set_components, ["set_id"], spread_by="doc_id", how="left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "set_id").alias("component_id"),
        (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
    )
    return groups if count_links else groups.drop("n_links")


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_sets: int = BLOCK_SETS,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected component) and `n_links` (the number
    of directly linked documents). Counting links is quadratic in the size of a near-duplicate group, and `n_links` is
    omitted when `count_links` is false. Shingles are compared by 64-bit hash; there are no false negatives.

    Texts are not truncated. Text with fewer than `width` words is a single shingle, and null or blank text has no links.
    Among rows with the same id, the greatest text is used. Rows with a null id have no links and no component.
    Empty input produces empty output.
    """
    return _link_groups(
        deduplicate_by_id(select_texts(docs)),
        width,
        as_fraction(threshold),
        block_sets,
        count_links,
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    groups = _link_groups(
        docs, width, as_fraction(threshold), BLOCK_SETS, count_links=False
    )
    duplicate_ids = groups.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    return prefiltered_anti_join(
        docs.select("doc_id", F.struct("*").alias("row")), duplicate_ids
    ).select("row.*")
