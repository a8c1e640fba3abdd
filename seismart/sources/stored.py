"""Insert, upsert and delete operations on plain partitioned Parquet tables."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seismart.operators.joins import semi_join, bitmap_anti_join, anti_join
from seismart.runtime import (
    COMPACT_CODEC,
    create_local_dataframe,
    materialize,
    materialize_and_aggregate,
    scratch_scope,
)
from seismart.sources import files
from seismart.sources.parquet import table_path

# Number of hash buckets for a new table without a layout. By default, derived from the size of its first batch.
BUCKETS_SETTING = "spark.seismart.buckets"
MIN_BUCKETS, ROWS_PER_BUCKET = 8, 1_000_000
# A partition is compacted once it has this many files, and they are below this size on average.
SMALL_FILES, SMALL_FILE_BYTES = 64, 4 << 20

Partition = tuple[int, ...]

# Layout for tables that are small, or that every change scans in full anyway.
UNPARTITIONED: Mapping[str, Column] = {}


def month_partitioning(date: Column) -> dict[str, Column]:
    """Return year and month partition expressions. Null dates map to year 0, month 0."""
    return {"ano": F.zeroifnull(F.year(date)), "mes": F.zeroifnull(F.month(date))}


class StoredTable:
    """A single-writer Parquet table that supports changes by key. Any Parquet reader can read it.

    ``layout`` maps integer partition columns to their expressions; rows with equal ``keys`` must share
    a partition. Without a layout, rows are hash-bucketed by their first key. A change reads and rewrites
    only the affected partitions. Every change is idempotent, so an interrupted job can simply be rerun.

    ``generated`` columns are derived from the others at write time, in the order given, which keeps wide
    values such as hash keys out of shuffles and sorts. ``usual`` maps columns to their common values, which
    are likewise left out for rows that match all of them. Within a file, rows are sorted by ``order``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: str,
        keys: Sequence[str],
        layout: Mapping[str, Column] | None = None,
        generated: Mapping[str, Column] | None = None,
        order: Sequence[str] = (),
        usual: Mapping[str, Column] | None = None,
    ) -> None:
        self.spark = spark
        self.path = table_path(folder, name)
        self.schema = schema
        self.keys = keys
        self.generated = generated or {}
        self.order = order
        self.usual = usual or {}
        self.columns: list[str] = StructType.fromDDL(schema).names
        self.given_columns = [
            column for column in self.columns if column not in self.generated
        ]
        self.partition_columns = ["bucket"] if layout is None else list(layout)
        self._layout = layout
        sidecar_paths = (
            files.join(folder, "_tables", name, entry)
            for entry in ("staged", "pending.json", "buckets")
        )
        self._staged_rows, self._staging_note, self._buckets_note = sidecar_paths

    def is_new(self) -> bool:
        """Return whether the table has never been written to."""
        self._finish_rewrite()
        return not self._has_partitions(self.path)

    def read(self, with_partitions: bool = False) -> DataFrame:
        """Read the current rows (empty for a new table). Filters on partition columns prune partitions."""
        self._finish_rewrite()
        df = self._scan(self.path)
        return df if with_partitions else df.select(*self.columns)

    def matching(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the stored rows that match ``df`` on the join keys ``on``, which must determine the partition.

        Only the partitions of ``df`` are read, and the table is not shuffled as long as ``df`` is small.
        """
        if self.is_new():
            return self.read()
        return semi_join(
            self._open(self._partitions(df)), df.select(*on).distinct(), on
        ).select(*self.columns)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, discarding any pending rewrite."""
        if files.exists(self.spark, self._staging_note):
            files.write_text(self.spark, self._staging_note, "")
        self._write(df, self.path, "overwrite", F.count("*"))

    def insert_missing(self, df: DataFrame) -> int:
        """Append the rows whose keys are not in the table, and return the number inserted."""
        if self.is_new():
            return self._write(df, self.path, "append", F.count("*"))
        with scratch_scope():
            batch_df, partitions = self._take_in(df.select(*self.given_columns))
            self._compact(partitions)
            return self._write(
                self._missing(batch_df, partitions), self.path, "append", F.count("*")
            )

    def backfill(self, df: DataFrame) -> None:
        """Insert rows with new keys by rewriting their partitions, so rows sharing a key are committed together."""
        if self.is_new():
            self._swap_in(self._arranged(df))
            return
        with scratch_scope():
            new_df = self._missing(*self._take_in(df.select(*self.given_columns)))
            partitions = self._partitions(new_df)
            self._rewrite(
                self._open(partitions).select(*self.given_columns).unionByName(new_df),
                partitions,
            )

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows, replacing all stored rows with the same keys."""
        if self.is_new():
            self._swap_in(self._arranged(df))
        else:
            self.merge(df, F.lit(False))

    def merge(self, changes: DataFrame, is_deletion: Column) -> None:
        """Atomically delete stored rows with the keys of ``changes`` and insert the changes that are not deletions."""
        with scratch_scope():
            self._finish_rewrite()
            batch_df, partitions = self._take_in(
                changes.select(*self.given_columns, is_deletion.alias("_is_deletion"))
            )
            unchanged_df = bitmap_anti_join(
                self._open(partitions), batch_df, self.keys
            ).select(*self.given_columns)
            self._rewrite(
                unchanged_df.unionByName(
                    batch_df.where("NOT _is_deletion").select(*self.given_columns)
                ),
                partitions,
            )

    def delete(self, deletes: DataFrame, on: Sequence[str]) -> None:
        """Delete the stored rows that match ``deletes`` on the join keys ``on``."""
        if not self.is_new():
            partitions = self._partitions(semi_join(self.read(), deletes, on))
            self._rewrite(
                bitmap_anti_join(self._open(partitions), deletes, on), partitions
            )

    def _layout_for(self, df: DataFrame) -> Mapping[str, Column]:
        """Return the partition expressions. The bucket count is fixed on first use and saved in a sidecar file."""
        if self._layout is None:
            buckets_path = self._buckets_note
            if not (
                files.exists(self.spark, buckets_path)
                and files.read_text(self.spark, buckets_path)
            ):
                count = self.spark.conf.get(BUCKETS_SETTING, None) or max(
                    df.count() // ROWS_PER_BUCKET, MIN_BUCKETS
                )
                files.write_text(self.spark, buckets_path, str(count))
            num_buckets = int(files.read_text(self.spark, buckets_path))
            self._layout = {
                "bucket": F.pmod(F.xxhash64(self.keys[0]), F.lit(num_buckets)).cast(
                    "int"
                )
            }
        return self._layout

    def _folder(self, partition: Partition) -> str:
        return files.join(
            self.path,
            *(
                f"{name}={value}"
                for name, value in zip(self.partition_columns, partition)
            ),
        )

    def _stored(self, partitions: Sequence[Partition]) -> list[Partition]:
        return [
            part for part in partitions if files.exists(self.spark, self._folder(part))
        ]

    def _compact(self, partitions: Sequence[Partition]) -> None:
        """Compact any of the given partitions that have accumulated many small files from appends."""
        stats = {
            part: files.get_file_count_and_size(self.spark, self._folder(part))
            for part in self._stored(partitions)
        }
        fragmented = [
            part
            for part, (count, size) in stats.items()
            if count >= max(SMALL_FILES, size / SMALL_FILE_BYTES)
        ]
        if fragmented:
            self._rewrite(self._open(fragmented), fragmented)

    def _has_partitions(self, path: str) -> bool:
        prefix = f"{self.partition_columns[0]}=" if self.partition_columns else "part-"
        return files.has_entries(self.spark, path, prefix)

    def _partitions(self, df: DataFrame) -> list[Partition]:
        """Collect the distinct partitions of ``df``. Their number is bounded by the date range or bucket count."""
        return [
            tuple(row)
            for row in df.select(*self._layout_for(df).values()).distinct().collect()
        ]

    def _take_in(self, df: DataFrame) -> tuple[DataFrame, list[Partition]]:
        """Materialize a batch and collect its partitions in the same pass."""
        partitions_agg = F.collect_set(F.array(*self._layout_for(df).values()))
        batch_df, partitions = materialize_and_aggregate(
            df, partitions_agg, COMPACT_CODEC
        )
        return batch_df, [tuple(part) for part in partitions]

    def _missing(
        self, batch_df: DataFrame, partitions: Sequence[Partition]
    ) -> DataFrame:
        """Return the batch rows whose keys are not in the table."""
        # Filter the table by the batch first, so a small batch does not shuffle the table.
        existing_keys = semi_join(
            self._open(partitions).select(*self.keys), batch_df, self.keys
        )
        # Usually few keys already exist. Materializing tells the planner their size, so the join won't shuffle full rows.
        return anti_join(
            batch_df,
            materialize(existing_keys) if self.partition_columns else existing_keys,
            self.keys,
        )

    def _read(self, base_path: str, paths: Sequence[str]) -> DataFrame:
        schema = self.schema + "".join(
            f", {name} int"
            for name in self.partition_columns
            if name not in self.columns
        )
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
        )

    def _scan(self, path: str) -> DataFrame:
        return self._read(path, [path] if self._has_partitions(path) else [])

    def _open(self, partitions: Sequence[Partition]) -> DataFrame:
        """Read the given partitions without listing any other folder."""
        return self._read(
            self.path, [self._folder(part) for part in self._stored(partitions)]
        )

    def _arranged(
        self, df: DataFrame, observe: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Rebalance and sort rows for writing, using few tasks per partition but splitting skewed partitions.

        Unless only projections follow this sort, the writer sorts again with the generated columns included.
        ``observe``, which may attach an observation, is therefore applied before the sort.
        """
        df = df.select(*self.given_columns)
        if self.usual:
            is_usual = reduce(
                and_,
                (F.col(name).eqNullSafe(value) for name, value in self.usual.items()),
            )
            df = df.withColumn(
                "_unusual", F.when(~is_usual, F.struct(*self.usual))
            ).drop(*self.usual)
        if self.partition_columns:
            df = df.withColumns(dict(self._layout_for(df))).hint(
                "rebalance", *self.partition_columns
            )
        df = observe(df)
        if order := [*self.partition_columns, *self.order]:
            df = df.sortWithinPartitions(*order)
        overrides = F.col("_unusual")
        df = df.withColumns(
            {
                name: F.when(overrides.isNull(), v).otherwise(overrides[name])
                for name, v in self.usual.items()
            }
        )
        for name, value in self.generated.items():
            df = df.withColumn(name, value)
        return df.select(*dict.fromkeys([*self.columns, *self.partition_columns]))

    def _write(self, df: DataFrame, path: str, mode: str, aggregate: Column) -> Any:
        """Write ``df`` and return an aggregate over it. Staging skips rebalancing, sorting and generated columns."""
        observation = Observation()

        def observe(df: DataFrame) -> DataFrame:
            return df.observe(observation, aggregate.alias("value"))

        if path == self._staged_rows:
            df = df.select(*self.given_columns).withColumns(dict(self._layout_for(df)))
            df, partition_by = observe(df), []
        else:
            df, partition_by = self._arranged(df, observe), self.partition_columns
        df.write.option("partitionOverwriteMode", "static").parquet(
            path, mode, partition_by, COMPACT_CODEC
        )
        return observation.get["value"]

    def _swap_in(self, df: DataFrame) -> None:
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, "overwrite", self.partition_columns, COMPACT_CODEC)

    def _rewrite(self, df: DataFrame, partitions: Sequence[Partition]) -> None:
        """Stage the new partition contents, write a commit marker, and copy the staged rows into the table."""
        if partitions:
            non_empty = self._write(
                df,
                self._staged_rows,
                "overwrite",
                F.collect_set(F.array(*self.partition_columns)),
            )
            emptied = sorted(set(partitions) - set(map(tuple, non_empty)))
            files.write_text(
                self.spark, self._staging_note, json.dumps({"emptied": emptied})
            )
            self._finish_rewrite()

    def _finish_rewrite(self) -> None:
        """Complete any pending rewrite by copying the fully staged partitions into the table.

        Spark replaces partitions one at a time, so a failure could leave one missing. The staged rows are
        retained until the commit marker is cleared, so the next access to the table retries the copy.
        """
        marker = files.exists(self.spark, self._staging_note) and files.read_text(
            self.spark, self._staging_note
        )
        if not marker:
            return
        staged_df = self._arranged(
            self.spark.read.schema(self.schema).parquet(self._staged_rows)
        )
        self._swap_in(staged_df)
        for partition in json.loads(marker)["emptied"]:
            staged_df.drop(*self.partition_columns).limit(0).write.parquet(
                self._folder(partition), mode="overwrite"
            )
        files.write_text(self.spark, self._staging_note, "")
