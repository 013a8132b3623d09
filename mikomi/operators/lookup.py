"""Skew-aware joins of per-key aggregates back to their source rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from mikomi.session import materialize

BROADCAST_BYTES_SETTING = "spark.mikomi.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20


class Lookup:
    """A materialized lookup table with one row per key and an estimated size.

    ``count_col`` holds the number of fact rows per key. A table within the broadcast threshold is
    broadcast in full. For a larger table only the hot keys are broadcast, so their fact rows are
    never shuffled. A key is hot if its share of the fact rows exceeds its size as a share of the
    threshold. Row shares sum to at most 1, so the hot keys fit within the threshold. The remaining
    keys use a shuffle join and are too rare to skew it. Without ``count_col``, duplicate keys are
    allowed, a larger table is shuffled in full, and skew is left to adaptive query execution.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], count_col: str | None = None
    ):
        self.table = materialize(table)
        self.keys = list(keys)
        self._rows = F.col(count_col) if count_col else F.lit(0)
        totals = self.table.agg(F.sum(self._row_bytes()), F.sum(self._rows)).first()
        self.total_bytes, self.total_rows = (total or 0 for total in totals)

    def attach_to(
        self, facts: DataFrame, how: Literal["inner", "left"] = "inner"
    ) -> DataFrame:
        """Join ``facts`` to the lookup table on its keys, using null-safe equality."""
        setting = facts.sparkSession.conf.get(BROADCAST_BYTES_SETTING, None)
        broadcast_threshold = int(setting or DEFAULT_BROADCAST_BYTES)
        aliases = {key: f"_lookup_{key}" for key in self.keys}
        join_condition = [
            F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
        ]
        lookup_df = self.table.withColumnsRenamed(aliases)
        # Avoid sorting the facts: use a hash join if the size per partition is within the threshold.
        n_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        join_hint = (
            "shuffle_hash"
            if self.total_bytes <= broadcast_threshold * n_partitions
            else "merge"
        )
        if self.total_bytes <= broadcast_threshold:
            joined_df = facts.join(F.broadcast(lookup_df), join_condition, how)
        elif not self.total_rows:
            joined_df = facts.join(lookup_df.hint(join_hint), join_condition, how)
        else:
            is_hot = self._rows * float(
                broadcast_threshold
            ) > self._row_bytes() * float(self.total_rows)
            hot_lookup = F.broadcast(
                self.table.filter(is_hot).withColumnsRenamed(aliases)
            )
            cold_lookup = (
                self.table.filter(~is_hot).withColumnsRenamed(aliases).hint(join_hint)
            )
            cold_facts = facts.join(hot_lookup, join_condition, "left_anti")
            joined_df = facts.join(hot_lookup, join_condition).unionByName(
                cold_facts.join(cold_lookup, join_condition, how)
            )
        return joined_df.drop(*aliases.values())

    def _row_bytes(self) -> Column:
        return _estimate_bytes(F.struct("*"), self.table.schema)


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size of ``value`` in bytes: an 8-byte slot plus any variable-length data."""
    slot_bytes = F.lit(8).cast("bigint")
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            slot_bytes,
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
        return slot_bytes + F.coalesce(array_bytes, slot_bytes)
    if isinstance(data_type, (StringType, BinaryType)):
        return 2 * slot_bytes + F.coalesce(F.octet_length(value), F.lit(0))
    return slot_bytes
