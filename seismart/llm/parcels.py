"""Shuffle large numbers of small records by packing them into a few rows.

Each packed row holds all of a task's records for one target partition, with each column serialized as a
binary value. Grouping by ``target`` shuffles only a few bytes per record and avoids per-record JVM overhead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seismart.llm.arrays import pack, run_starts, unpack

# Approximate number of records a task decodes for one target partition.
ENTRIES_PER_PARTITION = 1_000_000


class ShuffleCodec:
    """Encodes and decodes packed shuffle rows, given the records' column names and NumPy dtypes."""

    def __init__(self, **types: type) -> None:
        self.types = types
        self.schema = "target long, origin long, " + ", ".join(
            f"{name} binary" for name in types
        )

    def wrap(
        self, targets: np.ndarray, *columns: np.ndarray, origin: int = 0
    ) -> pa.Table:
        """Pack records into one row per distinct target. ``origin`` identifies the sender for routing responses."""
        order = np.argsort(
            targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
        )
        starts = run_starts(targets[order])
        packed = {
            "target": targets[order[starts]].astype(np.int64),
            "origin": np.full(len(starts), origin, np.int64),
        }
        for (name, dtype), column in zip(self.types.items(), columns, strict=True):
            packed[name] = pack(
                column.astype(dtype, copy=False)[order], np.append(starts, len(order))
            )
        return pa.table(packed)

    def open(self, packed: pa.Table) -> list[np.ndarray]:
        """Unpack all records into one array per column."""
        return [unpack(packed[name], dtype)[0] for name, dtype in self.types.items()]

    def origins(self, packed: pa.Table) -> np.ndarray:
        """Return the origin of each record, in the same order as ``open``."""
        name, dtype = next(iter(self.types.items()))
        return np.repeat(packed["origin"].to_numpy(), unpack(packed[name], dtype)[1])


def look_up(
    keys: np.ndarray, lookup_keys: np.ndarray, lookup_values: np.ndarray, default: int
) -> np.ndarray:
    """Return the value for each key, or ``default`` if the key is missing."""
    indexes = pc.index_in(pa.array(keys), value_set=pa.array(lookup_keys)).fill_null(
        len(lookup_keys)
    )
    return np.append(lookup_values.astype(np.int64), default)[indexes.to_numpy()]
