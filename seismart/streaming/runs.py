"""Maintain each station's runs of uninterrupted recording."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismart.functions.utc import MICROS_PER_SECOND, utc_date
from seismart.operators.intervals import merge_intervals
from seismart.operators.joins import semi_join
from seismart.runtime import cached, materialize, materialize_and_aggregate
from seismart.sources.stored import StoredTable, month_partitioning
from seismart.warehouse.coverage import get_recorded_intervals
from seismart.warehouse.facts import STATION_JOIN_KEY

_ID_BLOCK_BITS, _ID_BLOCKS = 26, 4096


class RecordingRunsSink:
    """A sink that merges new recordings into the stored runs of their stations.

    A log stores the batch that first delivered each record, and each run stores the batch that last changed it.
    A replayed batch therefore finds the same new records and can detect whether its runs were already written.
    Runs are partitioned by end month, so a batch skips the months before its earliest record.
    """

    def __init__(self, spark: SparkSession, folder: str, max_gap_seconds: int) -> None:
        key_schema = "network string, station string"
        record_schema = f"{key_schema}, record_id bigint, start_ts timestamp, end_ts timestamp, batch_id bigint"
        run_schema = f"{key_schema}, run_start timestamp, run_end timestamp, record_count bigint, batch_id bigint"
        # IDs increase in arrival order, so a batch is checked against only a few log partitions, even for late data.
        id_layout = {
            "block": F.pmod(
                F.shiftright("record_id", _ID_BLOCK_BITS), F.lit(_ID_BLOCKS)
            ).cast("int")
        }
        self._records = StoredTable(
            spark, folder, "run_records", record_schema, ["record_id"], id_layout
        )
        month_layout = month_partitioning(utc_date(F.col("run_end")))
        self._runs = StoredTable(
            spark,
            folder,
            "recording_runs",
            run_schema,
            [*STATION_JOIN_KEY, "run_end"],
            month_layout,
        )
        self._pause = max_gap_seconds * MICROS_PER_SECOND

    def __call__(self, recordings: DataFrame, batch_id: int) -> None:
        batch_id_col = F.lit(batch_id).cast("bigint")
        valid_df = (
            recordings.dropna(subset=list(STATION_JOIN_KEY))
            .where("end_ts >= start_ts")
            .withColumn("batch_id", batch_id_col)
        )
        with cached(valid_df.select(*self._records.columns).distinct()) as records:
            self._records.insert_missing(records)
            new_records = self._records.matching(records, ["record_id"]).where(
                F.col("batch_id") == batch_id_col
            )
            intervals = get_recorded_intervals(
                new_records, STATION_JOIN_KEY
            ).withColumn("record_count", F.lit(1))
            cutoff = utc_date(F.timestamp_micros(F.min("start") - self._pause))
            new_runs, first_month = materialize_and_aggregate(
                self._joined(intervals), F.year(cutoff) * 12 + F.month(cutoff)
            )

        recent_runs = self._runs.read(with_partitions=True).where(
            F.col("ano") * 12 + F.col("mes") >= F.lit(first_month)
        )
        if not recent_runs.where(F.col("batch_id") == batch_id_col).isEmpty():
            return
        bounds_micros = F.unix_micros("run_start").alias("start"), F.unix_micros(
            "run_end"
        ).alias("end")
        existing_runs = semi_join(recent_runs, new_runs, STATION_JOIN_KEY).select(
            *STATION_JOIN_KEY, *bounds_micros, "record_count"
        )
        merged_runs = materialize(
            self._joined(new_runs.unionByName(existing_runs)).select(
                *existing_runs.columns
            )
        )
        deletes = existing_runs.subtract(merged_runs).withColumn("gone", F.lit(True))
        inserts = merged_runs.subtract(existing_runs)
        timestamps = {
            "run_start": F.timestamp_micros("start"),
            "run_end": F.timestamp_micros("end"),
        }
        changes = deletes.unionByName(inserts, allowMissingColumns=True).withColumns(
            {**timestamps, "batch_id": batch_id_col}
        )
        self._runs.merge(changes, is_deletion=F.isnotnull("gone"))

    def _joined(self, intervals: DataFrame) -> DataFrame:
        return merge_intervals(intervals, STATION_JOIN_KEY, self._pause, "record_count")

    def read(self) -> DataFrame:
        """Read the current runs."""
        return self._runs.read().drop("batch_id")
