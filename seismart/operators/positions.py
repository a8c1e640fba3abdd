"""Global row numbering without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismart.runtime import create_local_dataframe, materialize_and_aggregate

BLOCK_BITS = 14
ROWS_PER_TASK = 500_000

_BLOCK_OFFSETS_SCHEMA = "_block bigint, _size bigint, _start bigint"


def _with_block_offsets(
    block_sizes: DataFrame, block_count: int, block_bits: int
) -> DataFrame:
    """Add ``_start``, the number of rows in preceding blocks, to each (_block, _size) row.

    Up to ``2 ** block_bits`` blocks are summed on the driver. More are grouped recursively into parent blocks.
    """
    if block_count <= 1 << block_bits:
        blocks = sorted(block_sizes.collect())
        offsets = accumulate((size for _, size in blocks), initial=0)
        rows = [(*block, offset) for block, offset in zip(blocks, offsets)]
        return create_local_dataframe(
            block_sizes.sparkSession, rows, _BLOCK_OFFSETS_SCHEMA
        )
    parent = F.shiftright("_block", block_bits)
    parent_sizes = block_sizes.groupBy(parent.alias("_block")).agg(
        F.sum("_size").alias("_size")
    )
    parent_offsets = _with_block_offsets(
        *materialize_and_aggregate(parent_sizes, F.count("*")), block_bits
    )
    offset_in_parent = F.sum("_size").over(
        Window.partitionBy("_parent").orderBy("_block")
    ) - F.col("_size")
    return (
        block_sizes.withColumn("_parent", parent)
        .join(
            parent_offsets.select(F.col("_block").alias("_parent"), "_start"), "_parent"
        )
        .select("_block", "_size", (F.col("_start") + offset_in_parent).alias("_start"))
    )


class RowIndexer:
    """Assign positions 0 to ``total - 1`` to rows sorted by ``order``.

    The first sort column must be a non-null integer. Its high bits partition the table into blocks,
    and a row's position is its block's offset plus its rank within the block. Blocks depend only on
    values, so positions are deterministic across task retries. Rows that tie on all sort columns
    must be exact duplicates; they get consecutive positions.

    The constructor eagerly computes the block sizes, in one pass over the first sort column.
    """

    def __init__(
        self,
        df: DataFrame,
        order: Sequence[str],
        block_bits: int = BLOCK_BITS,
        rows_per_task: int = ROWS_PER_TASK,
    ) -> None:
        self._rows, self._order = df, list(order)
        self._bits = block_bits
        self._rows_per_task = rows_per_task
        self._block = F.shiftright(F.col(order[0]).cast("bigint"), block_bits)
        block_sizes = df.groupBy(self._block.alias("_block")).agg(
            F.count("*").alias("_size")
        )
        block_sizes, (block_count, total, max_block_size) = materialize_and_aggregate(
            block_sizes, F.array(F.count("*"), F.sum("_size"), F.max("_size"))
        )
        self._starts = _with_block_offsets(block_sizes, block_count, block_bits)
        self._has_large_block = (max_block_size or 0) > rows_per_task
        self.total: int = total or 0

    def exact(self, output_col: str) -> DataFrame:
        """Return the rows with their exact position in ``output_col``. This shuffles the table."""
        return self._number(self._rows, self._starts, output_col)

    def relative_to(self, splits: Sequence[int], output_col: str) -> DataFrame:
        """Add an approximate position ``output_col`` that is below a split if and only if the exact position is.

        For a large table, only the blocks that contain a split are sorted. Other rows are not shuffled.
        """
        if self.total <= self._rows_per_task:
            return self.exact(output_col)
        splits = sorted({0, *(split for split in splits if 0 < split < self.total)})
        has_split = F.exists(
            F.lit(splits),
            lambda split: (split - F.col("_start")).between(0, F.col("_size") - 1),
        )
        blocks = sorted(self._starts.where(has_split).collect())
        sort_col = F.col(self._order[0])
        range_filters, approx_position = [], F.lit(0)
        for block, size, offset in blocks:
            lower = block << self._bits
            upper = ((block + 1) << self._bits) - 1
            range_filters.append(sort_col.between(lower, upper))
            approx_position = F.when(sort_col > upper, offset + size).otherwise(
                approx_position
            )
        in_split_block = reduce(or_, range_filters)
        approx_df = self._rows.where(~in_split_block).withColumn(
            output_col, approx_position.cast("bigint")
        )
        offsets = create_local_dataframe(
            self._rows.sparkSession, blocks, _BLOCK_OFFSETS_SCHEMA
        )
        return approx_df.unionByName(
            self._number(self._rows.where(in_split_block), offsets, output_col)
        )

    def _number(self, df: DataFrame, offsets: DataFrame, output_col: str) -> DataFrame:
        block_window = Window.partitionBy("_block").orderBy(*self._order)
        if not self._has_large_block:
            position = F.col("_start") + F.row_number().over(block_window) - 1
            return self._with_start(df, offsets).select(
                *df.columns, position.alias(output_col)
            )

        # Oversized blocks are caused by duplicates. Collapse them into one row with a count for the
        # sort, then expand them again in chunks distributed across tasks.
        payload = [
            F.first(column).alias(column)
            for column in df.columns
            if column not in self._order
        ]
        groups = self._with_start(
            df.groupBy(*self._order).agg(F.count("*").alias("_copies"), *payload),
            offsets,
        )
        last_position = F.col("_start") + F.sum("_copies").over(block_window) - 1
        chunk_starts = F.sequence(
            F.col("_last") - F.col("_copies") + 1, "_last", F.lit(self._rows_per_task)
        )
        chunks = groups.withColumn("_last", last_position).withColumn(
            "_first", F.explode(chunk_starts)
        )
        positions = F.sequence(
            "_first", F.least("_last", F.col("_first") + self._rows_per_task - 1)
        )
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return chunks.repartition(num_partitions, "_first").select(
            *df.columns, F.explode(positions).alias(output_col)
        )

    def _with_start(self, df: DataFrame, offsets: DataFrame) -> DataFrame:
        return df.withColumn("_block", self._block).join(offsets, "_block", "left")


def bucketize(
    position: Column, splits: Sequence[int], values: Sequence[Column]
) -> Column:
    """Return the value for the first split greater than ``position``, or the last value if there is none."""
    *bucket_values, result = values
    for split, value in reversed(list(zip(splits, bucket_values, strict=True))):
        result = F.when(position < split, value).otherwise(result)
    return result
