"""Read sorted Arrow batches so that rows of one group stay together, and add up arrays that many tasks give."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICES = "part int, numbers binary"
_SLICE = 1 << 14


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, longest: int | None = None) -> Iterator[pa.Table]:
    """Tables that each hold whole groups of equal `key`; the input is sorted by it.

    A group beyond `longest` rows comes in parts, each opening with the last row of the one before.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if (keys != keys[-1]).any() else 0
        if held and (last or held[-1].column(key)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
        if longest and sum(b.num_rows for b in held) > longest:
            yield pa.Table.from_batches(held)
            held = [held[-1].slice(held[-1].num_rows - 1)]
    if held:
        yield pa.Table.from_batches(held)


def portions(table: pa.Table, key: str, rows: int) -> Iterator[pa.Table]:
    """`table` in parts of whole groups with about `rows` rows, to bound what is worked on at once."""
    keys = table.column(key).to_numpy()
    ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys))
    low = 0
    while low < len(keys):
        high = int(ends[min(np.searchsorted(ends, low + rows), len(ends) - 1)])
        yield table.slice(low, high - low)
        low = high


def in_slices(numbers: np.ndarray) -> pa.RecordBatch:
    """An array as rows of SLICES, for `summed` to add to those of other tasks."""
    cut = [numbers[low:low + _SLICE].tobytes() for low in range(0, len(numbers), _SLICE)]
    return pa.RecordBatch.from_arrays([pa.array(range(len(cut)), pa.int32()), pa.array(cut, pa.binary())],
                                      ["part", "numbers"])


def summed(slices: DataFrame, size: int, dtype: type) -> np.ndarray:
    """The sum of all tasks' arrays of `size` numbers; one array reaches the driver, however many tasks there are."""

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, numbers in zip(batch.column("part").to_pylist(), batch.column("numbers")):
                values = np.frombuffer(numbers.as_buffer(), dtype)
                sums[part] = sums[part] + values if part in sums else values.copy()
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()),
                                          pa.array([v.tobytes() for v in sums.values()], pa.binary())], ["part", "numbers"])

    # Sorted, so that a repeated task adds in the same order.
    total = np.zeros(size, dtype)
    for row in slices.repartition("part").sortWithinPartitions("part", "numbers").mapInArrow(add, SLICES).collect():
        values = np.frombuffer(row["numbers"], dtype)
        total[row["part"] * _SLICE:][:len(values)] = values
    return total
