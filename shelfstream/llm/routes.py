"""Multi-hop shuffle of packed records to a large number of shards.

Partitioning a batch across 100,000 shards leaves only a few records per shard, which defeats packing. Instead, each
task writes to a bounded number of shard groups, and relay tasks repartition the records within each group.
"""

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from shelfstream.llm.packed import (
    PACKED_SCHEMA,
    group_by_shard,
    partition_records,
    make_records,
    unpack,
)

# Maximum number of packed rows a task emits per batch of records.
FAN_OUT = 4_096


@dataclass(frozen=True)
class Route:
    """A routing plan for one record type. `groups` holds the number of shards per relay group at each hop."""

    dtype: np.dtype
    shards: int
    groups: tuple[int, ...]

    @classmethod
    def to(cls, shards: int, dtype: np.dtype, reach: int | None = None) -> "Route":
        """Build the route with the fewest hops. `reach` is the number of shards one sender targets (default: all)."""
        num_hops = 1
        while (reach or shards) > FAN_OUT and FAN_OUT**num_hops < shards:
            num_hops += 1
        hop_fan_out = int(np.ceil(shards ** (1 / num_hops)))
        return cls(
            dtype,
            shards,
            tuple(hop_fan_out**power for power in range(num_hops - 1, 0, -1)),
        )

    @property
    def _addressed(self) -> np.dtype:
        return np.dtype([("shard", "<i4"), ("alike", "u1"), ("record", self.dtype)])

    def send(
        self, records: np.ndarray, shards: np.ndarray, alike: np.ndarray | None = None
    ) -> pa.RecordBatch:
        """Pack records for the first hop, like `partition_records`. Pass the output to `relayed` or `received`."""
        if not self.groups:
            return partition_records(records, shards, alike)
        return self._hop(
            make_records(
                self._addressed,
                shard=shards,
                record=records,
                alike=0 if alike is None else alike,
            )
        )

    def _hop(self, records: np.ndarray, number: int = 0) -> pa.RecordBatch:
        """Partition addressed records for hop `number`.

        A group has as many relays as shards, so each relay receives about one shard's worth of data. The sender
        selects a relay by hashing the batch contents.
        """
        if number == len(self.groups):
            return partition_records(
                records["record"], records["shard"], records["alike"]
            )
        group_size = self.groups[number]
        salt = zlib.crc32(records) >> 1
        starts = records["shard"] // group_size * group_size
        return partition_records(
            records,
            starts + salt % np.minimum(group_size, self.shards - starts),
            records["alike"],
        )

    def _relay(self, packed_df: DataFrame, number: int) -> DataFrame:
        def forward_records(table: pa.Table) -> pa.Table:
            return pa.table(
                self._hop(unpack(table["records"].sort(), self._addressed), number)
            )

        return group_by_shard(packed_df, self.shards).applyInArrow(
            forward_records, PACKED_SCHEMA
        )

    def relayed(self, packed_df: DataFrame) -> DataFrame:
        """Run all relay hops and return `PACKED_SCHEMA` rows keyed by their destination shard."""
        for hop in range(len(self.groups)):
            packed_df = self._relay(packed_df, hop + 1)
        return packed_df

    def received(self, packed_df: DataFrame) -> GroupedData:
        return group_by_shard(self.relayed(packed_df), self.shards)
