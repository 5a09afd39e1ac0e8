"""Match Parquet rows against an arbitrarily large key set without a broadcast or a shuffle of the full rows.

A key-only semi join finds the matching keys in each file split. These key lists are written to the shared scratch
folder, and each scan task uses PyArrow to read only the shard containing its split's list.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.sources.folders import Folder
from shelfstream.sources.markers import resolve_uri
from shelfstream.sources.scratch import new_scratch_folder

# A split has up to 2 ** 18 rows, which bounds the size of its key list regardless of file size.
STRETCH_BITS = 18
KEYS_PER_SHARD = 250_000

# After any other plan node, a task could see rows from every split, or a row's source file could be nondeterministic.
_SCAN_PLAN_NODES = {"Project", "Filter", "SubqueryAlias"}


def scan_split_id(rows: DataFrame) -> Column | None:
    """Return a column identifying each row's file split, or None if `rows` is not a direct Parquet scan."""
    plan_node = rows._jdf.queryExecution().analyzed()
    while plan_node.nodeName() in _SCAN_PLAN_NODES:
        plan_node = plan_node.child()
    if plan_node.nodeName() != "LogicalRelation":
        return None
    try:
        metadata = rows.metadataColumn("_metadata")
        split_id = F.xxhash64(
            metadata["file_path"], F.shiftright(metadata["row_index"], STRETCH_BITS)
        )
        rows.select(split_id)
    except AnalysisException:
        return None
    return split_id


def is_listed(
    rows: DataFrame, key_hash: Column, keys_df: DataFrame, count: int
) -> Column:
    """Eagerly write per-split key lists and return a predicate for rows whose `key_hash` matches one in `keys_df`.

    `count` is the number of keys in `keys_df`. Each key is shuffled at most once per split, however many rows share it.
    """
    spark = rows.sparkSession
    split_id_col = scan_split_id(rows)
    num_shards = count // KEYS_PER_SHARD + 1
    split_keys_df = rows.select(
        key_hash.alias("key_hash"), split_id_col.alias("stretch")
    ).distinct()
    matched_df = split_keys_df.join(
        keys_df.select(key_hash.alias("key_hash")), "key_hash", "left_semi"
    )
    # Add a null-key placeholder to every shard, so a missing shard is an error rather than an empty list.
    padded_df = matched_df.union(spark.range(num_shards).select(F.lit(None), "id"))
    sharded_df = padded_df.withColumn(
        "shard", F.pmod("stretch", F.lit(num_shards))
    ).repartition(num_shards, "shard")
    path = f"{new_scratch_folder(spark)}/lists"
    sharded_df.sortWithinPartitions("shard", "stretch").write.parquet(
        path, partitionBy="shard"
    )
    uri = Folder(spark, path).uri()

    @F.arrow_udf("boolean")
    def is_in_key_list(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        fs, folder = resolve_uri(uri)

        @lru_cache(maxsize=1)
        def load_key_list(split_id: int) -> np.ndarray:
            shard_path = f"{folder}/shard={split_id % num_shards}"
            key_table = pq.read_table(
                shard_path,
                filesystem=fs,
                filters=[("stretch", "=", split_id)],
                use_threads=False,
            )
            return key_table["key_hash"].drop_null().to_numpy()

        for split_ids, key_hashes in batches:
            split_ids_np = split_ids.to_numpy()
            hashes_np = key_hashes.to_numpy()
            mask = np.zeros(len(split_ids), bool)
            for split_id in split_ids.unique().to_pylist():
                mask[split_ids_np == split_id] = np.isin(
                    hashes_np[split_ids_np == split_id], load_key_list(split_id)
                )
            yield pa.array(mask)

    return is_in_key_list(split_id_col, key_hash)
