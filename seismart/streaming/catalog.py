"""Maintain the catalogue of live files from recordings and status updates that arrive in any order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismart.runtime import cached, run_concurrently
from seismart.sources.stored import StoredTable
from seismart.warehouse.labels import DELETED
from seismart.warehouse.status import (
    get_latest_status_updates,
    get_status_update_log,
    clean_status_updates,
)


def union_catalog_events(recordings: DataFrame, updates: DataFrame) -> DataFrame:
    """Union the recording and status update streams so that the catalogue has a single writer."""
    events = recordings.select("filename", "record_id").unionByName(
        updates, allowMissingColumns=True
    )
    return events.dropna(subset="filename")


class CatalogSink:
    """A sink for ``union_catalog_events`` that logs records and status updates, then recomputes affected entries.

    Each file's entry is rebuilt from both logs, so a deletion can arrive before its file, and a restored
    file regains all its records.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        entry_schema = "filename string, record_count bigint, last_record_id bigint, status_date date"
        self.entries = StoredTable(
            spark, folder, "live_catalog", entry_schema, ["filename"]
        )
        record_schema = "filename string, record_id bigint"
        self._records = StoredTable(
            spark, folder, "catalog_records", record_schema, ["filename", "record_id"]
        )
        self._notices = get_status_update_log(spark, folder)

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        with cached(events):
            self._log(events)
            records_by_file = self._records.matching(events, ["filename"]).groupBy(
                "filename"
            )
            file_stats = records_by_file.agg(
                F.count("*").alias("record_count"),
                F.max("record_id").alias("last_record_id"),
            )
            latest_updates = get_latest_status_updates(
                self._notices.matching(events, ["filename"])
            )
            entries = file_stats.join(
                latest_updates.withColumnRenamed("update_date", "status_date"),
                "filename",
                "left",
            )
            self.entries.merge(entries, is_deletion=F.col("status").eqNullSafe(DELETED))

    def _log(self, events: DataFrame) -> None:
        records = events.select("filename", "record_id").dropna().distinct()
        updates = clean_status_updates(events.drop("record_id"))
        inserts = [
            partial(self._records.insert_missing, records),
            partial(self._notices.insert_missing, updates),
        ]
        run_concurrently(events.sparkSession, inserts)
