"""Hilbert curve sharding, which enables file skipping for filters on any of several columns.

A lexicographic sort clusters only the leading column. A Hilbert curve preserves locality in all dimensions, so any
contiguous index range has a compact bounding box. Implemented entirely with native Spark expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.plans.ranking import with_row_number, with_exclusive_cumsum
from starsift.schemas import quoted
from starsift.validation import require_columns

_OUTPUT_COLUMNS = ("curve_index", "shard", "slot")


def assign_shards(
    docs: DataFrame, dimensions: Sequence[str], shards: int, bits: int = 8
) -> DataFrame:
    """Add ``curve_index``, a 0-based ``shard``, and ``slot``, the consecutive 0-based position within the shard.

    Each column in ``dimensions`` may have any sortable atomic type and is quantized into ``2 ** bits`` cells by exact
    rank, nulls first. Rows are sorted by the Hilbert index of their cells, then by ``doc_id``, and split into shards
    whose sizes differ by at most one. A skewed value with a third of the rows thus spans a third of the shards and tasks.

    All rows are preserved, including duplicates and rows with a null id. Rows that tie on both sort keys get adjacent
    positions in arbitrary order. If there are fewer rows than shards, some shards are empty.
    """
    require_columns(docs, ("doc_id", *dimensions), "the corpus")
    if shards < 1 or not 0 < bits * len(dimensions) < 64 or bits > 16:
        raise ValueError(
            "sharding needs a shard, a dimension, and 1 to 16 bits per dimension but under 64 in all"
        )
    curve_index = hilbert_index(_quantize_dimensions(docs, dimensions, bits), bits)
    row = F.struct(
        *(quoted(name) for name in docs.columns if name.lower() not in _OUTPUT_COLUMNS)
    )
    indexed = docs.select(row.alias("row"), curve_index.alias("curve_index"))
    numbered = with_row_number(indexed, ["curve_index", "row.doc_id"], "number")
    total_rows = max(numbered.count(), 1)
    sharded = numbered.withColumn(
        "shard", F.expr(f"int((number - 1) * {shards} div {total_rows})")
    )
    shard_start = F.expr(f"(bigint(shard) * {total_rows} + {shards - 1}) div {shards}")
    return sharded.select(
        "row.*",
        "curve_index",
        "shard",
        (F.col("number") - 1 - shard_start).alias("slot"),
    )


def shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Build the manifest for shard pruning: row count (``rows``) and min/max values (``lowest``, ``highest``)."""
    return sharded.groupBy("shard").agg(
        F.count("*").alias("rows"),
        F.struct(*(F.min(quoted(name)).alias(name) for name in dimensions)).alias(
            "lowest"
        ),
        F.struct(*(F.max(quoted(name)).alias(name) for name in dimensions)).alias(
            "highest"
        ),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard and sorted in curve order, without another shuffle."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a point with non-negative integer coordinates below ``2 ** bits``.

    Follows Skilling, "Programming the Hilbert curve" (2004): undo the rotations and reflections from the coarsest
    level down, then decode the interleaved bits as a Gray code.
    """
    n_dims = len(cells)
    steps = F.sequence(F.lit(0), F.lit(bits * n_dims - 1))

    def bit_position(step: Column) -> Column:
        return bits - 1 - F.floor(step / n_dims).cast("int")

    def get_bit(point: Column, step: Column) -> Column:
        return F.bit_get(F.get(point, step % n_dims), bit_position(step))

    def undo_rotation(point: Column, step: Column) -> Column:
        low_mask = F.call_function("shiftleft", F.lit(1), bit_position(step)) - 1
        swap_mask = (
            F.get(point, 0).bitwiseXOR(F.get(point, step % n_dims)).bitwiseAND(low_mask)
        )
        reflected = F.transform(
            point,
            lambda value, axis: F.when(axis == 0, value.bitwiseXOR(low_mask)).otherwise(
                value
            ),
        )
        swapped = F.transform(
            point,
            lambda value, axis: F.when(
                axis.isin(0, step % n_dims), value.bitwiseXOR(swap_mask)
            ).otherwise(value),
        )
        return F.when(get_bit(point, step) == 1, reflected).otherwise(swapped)

    def decode_gray_code(point: Column) -> Column:
        return F.aggregate(
            steps,
            F.expr("0L"),
            lambda index, step: 2 * index + (index + get_bit(point, step)) % 2,
        )

    return F.aggregate(
        steps, F.array(*cells).cast("array<int>"), undo_rotation, decode_gray_code
    )


def _quantize_dimensions(
    docs: DataFrame, dimensions: Sequence[str], bits: int
) -> list[Column]:
    """Return one expression per dimension that maps a value to the cell containing its midrank."""
    value_cols = [f"value_{axis}" for axis in range(len(dimensions))]
    values = docs.select(*map(quoted, dimensions)).toDF(*value_cols)
    counts = values.groupingSets([[name] for name in value_cols], *value_cols).agg(
        F.array_position(F.array(*map(F.grouping, value_cols)), 0).alias("axis"),
        F.count("*").alias("count"),
    )
    total_rows = max(values.count(), 1)
    # Each dimension's counts sum to the row count, so its cumulative sum starts at a multiple of total_rows.
    cell = F.expr(
        f"int((2 * (before % {total_rows}) + count) * {2**bits} div {2 * total_rows}) AS cell"
    )
    ranked = with_exclusive_cumsum(counts, ["axis", *value_cols], "count", "before")
    cell_minimums = (
        ranked.groupBy("axis", cell)
        .agg(*(F.min(name).alias(name) for name in value_cols))
        .collect()
    )
    cells = []
    for dimension, name in zip(dimensions, value_cols, strict=True):
        boundaries = sorted(
            (row["cell"], row[name]) for row in cell_minimums if row[name] is not None
        )
        cells.append(_binary_search_cell(F.col(quoted(dimension)), boundaries, bits))
    return cells


def _binary_search_cell(
    value: Column, boundaries: list[tuple[int, object]], bits: int
) -> Column:
    """Binary search (cell, lower bound) pairs for the last cell whose bound is at most ``value``, defaulting to 0."""
    if not boundaries:
        return F.lit(0)
    cells, lower_bounds = (
        F.lit(list(column)) for column in zip(*boundaries, strict=True)
    )
    return F.aggregate(
        F.lit([2**level for level in range(bits, -1, -1)]),
        F.lit(-1),
        lambda index, step: F.when(
            F.get(lower_bounds, index + step) <= value, index + step
        ).otherwise(index),
        lambda index: F.coalesce(F.get(cells, index), F.lit(0)),
    )
