"""Size-balanced document sharding using histogram sort (Kalé and Krishnan, 1993), in pure Spark SQL.

Documents are sorted by the hash of the text, then the hash of the id. This randomises the corpus order while keeping
identical texts adjacent. Each pass computes exact row and byte counts between candidate boundaries (probes), using a
narrow table of keys and sizes. If no boundary is close enough to an even split, the next pass subdivides that
histogram cell. The full documents are shuffled only once, at the end.

That shuffle partitions by cell rather than by shard. The counts give each cell's row offset, so slots are numbered
in parallel and a shard can be much larger than a single task.
"""

import math
from bisect import bisect_left, bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardlake.functions.sql import exprs
from wardlake.llm.corpus import unique_column_name
from wardlake.operators.staging import stage

# Each document is stored with an 8-byte length prefix.
SIZE_EXPR = "coalesce(octet_length(text), 0) + 8L"

_SORT_KEY_EXPR = (
    "concat(lpad(hex(xxhash64(text)), 16, '0'), lpad(hex(xxhash64(doc_id)), 16, '0'))"
)
_N_PROBES = 256

# Cells are split to about this size, unless that would produce too many to embed in a query plan.
_CELL_BYTES = 64 * 1024 * 1024
_MAX_CELLS = 100_000


class HistogramCell(NamedTuple):
    """Minimum key, maximum key, row count and byte count of the documents between two probes."""

    low: str
    high: str
    n_rows: int
    n_bytes: int


def assign_shards(
    docs: DataFrame, n_shards: int, tolerance: float = 0.005
) -> DataFrame:
    """Add each document's `size` in bytes, plus its `shard` and `slot` within it, both numbered consecutively from 0.

    Each shard boundary is within `tolerance` times the mean shard size of an even split, or else at the nearest
    document boundary. Identical texts share a shard unless that would exceed the tolerance. The result does not
    depend on how the input is partitioned. With fewer documents than shards, some shards are empty.

    A null or empty text has size 8, and ids may be null. Duplicate rows get consecutive slots in the same shard.
    Texts are never split. All columns are preserved, except that existing `size`, `shard` or `slot` columns are
    overwritten. Empty input returns an empty result.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    cells = _build_histogram(
        stage(docs.selectExpr(f"{_SORT_KEY_EXPR} AS key", f"{SIZE_EXPR} AS size")),
        n_shards,
        tolerance,
    )
    cells = cells or [HistogramCell("", "", 0, 0)]
    first_cells = [0, *(boundary for boundary, _ in _choose_splitters(cells, n_shards))]
    shard_by_cell = [bisect_right(first_cells, i) - 1 for i in range(len(cells))]
    row_offsets = [0, *accumulate(cell.n_rows for cell in cells)]
    slot_offsets = [
        row_offsets[i] - row_offsets[first_cells[shard]]
        for i, shard in enumerate(shard_by_cell)
    ]

    key_col = unique_column_name(docs, "key")
    cell_col = unique_column_name(docs, "cell")
    keyed = docs.withColumns({"size": expr(SIZE_EXPR), key_col: expr(_SORT_KEY_EXPR)})
    binned = keyed.withColumn(
        cell_col, expr(_bisect_right(key_col, [cell.low for cell in cells[1:]]))
    )
    position_expr = (
        f"row_number() OVER (PARTITION BY {cell_col} ORDER BY {key_col}) - 1"
    )
    shard_expr = f"int({_array_literal(shard_by_cell)}[{cell_col}])"
    slot_expr = f"bigint({_array_literal(slot_offsets)}[{cell_col}]) + {position_expr}"
    return binned.withColumns(
        {"shard": expr(shard_expr), "slot": expr(slot_expr)}
    ).drop(key_col, cell_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` as Parquet partitioned by shard, without another shuffle."""
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def _build_histogram(
    keys: DataFrame, n_shards: int, tolerance: float
) -> list[HistogramCell]:
    """Return cells in key order, refined enough to place every splitter and to number each cell's rows in one task."""
    cells = _count_between(keys, [])
    total_bytes = sum(cell.n_bytes for cell in cells)
    target_bytes = max(
        min(total_bytes / _N_PROBES, _CELL_BYTES), total_bytes / _MAX_CELLS
    )
    while True:
        cells_to_split = {cell for cell in cells if cell.n_bytes > 2 * target_bytes}
        for boundary, error_bytes in _choose_splitters(cells, n_shards):
            if abs(error_bytes) > tolerance * total_bytes / n_shards:
                cells_to_split.add(cells[boundary - 1 if error_bytes > 0 else boundary])
        probes = {
            probe
            for cell in cells_to_split
            for probe in _probes_within(cell, target_bytes)
        }
        if not probes:
            return cells
        cells = _count_between(keys, sorted(probes.union(cell.low for cell in cells)))


def _choose_splitters(
    cells: list[HistogramCell], n_shards: int
) -> list[tuple[int, float]]:
    """Return the nearest cell boundary index for each even split, and its error in bytes (positive past the split)."""
    offsets = [0, *accumulate(cell.n_bytes for cell in cells)]
    splitters = []
    for shard in range(1, n_shards):
        target = offsets[-1] * shard / n_shards
        upper = bisect_left(offsets, target)
        nearest = (
            upper - 1
            if upper and target - offsets[upper - 1] < offsets[upper] - target
            else upper
        )
        splitters.append((nearest, offsets[nearest] - target))
    return splitters


def _probes_within(cell: HistogramCell, target_bytes: float) -> list[str]:
    """Return evenly spaced keys above the cell's minimum, or an empty list if it has a single key."""
    low, high = int(cell.low, 16), int(cell.high, 16)
    step = (high - low) // max(_N_PROBES, math.ceil(cell.n_bytes / target_bytes)) + 1
    return [f"{probe:032X}" for probe in range(low + step, high + 1, step)]


def _count_between(keys: DataFrame, probes: list[str]) -> list[HistogramCell]:
    cells = keys.groupBy(expr(f"{_bisect_right('key', probes)} AS cell"))
    cell_stats = cells.agg(
        *exprs("min(key)", "max(key)", "count(*)", "sum(size)")
    ).drop("cell")
    return sorted(HistogramCell(*row) for row in cell_stats.collect())


def _bisect_right(key_col: str, bounds: list[str]) -> str:
    """Build a SQL binary search that counts the sorted bounds less than or equal to the key."""
    if not bounds:
        return "0"
    next_count = "found + shiftleft(1, step)"
    can_advance = f"get({_array_literal(bounds)}, {next_count} - 1) <= {key_col}"
    return f"aggregate(sequence({len(bounds).bit_length() - 1}, 0), 0, (found, step) -> IF({can_advance}, {next_count}, found))"


def _array_literal(values: list) -> str:
    """Build one literal that Spark constant-folds into a string array, which plans far faster than one per value."""
    return f"split('{','.join(map(str, values))}', ',')"
