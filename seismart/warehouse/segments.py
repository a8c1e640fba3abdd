"""Track the latest version of each recorded segment, keyed by filename and start timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismart.functions.utc import utc_date
from seismart.operators.ranking import latest_per_key
from seismart.runtime import cached, run_concurrently
from seismart.sources.inputs import RECORDINGS
from seismart.sources.stored import StoredTable, month_partitioning

SEGMENT_KEY = ("filename", "start_ts")

_VERSION_SCHEMA = "filename string, start_ts timestamp, record_id bigint, harvest_id bigint, end_ts timestamp, npts bigint"


def has_segment_key() -> Column:
    """Return a predicate for cleaned recordings whose segment key columns are both non-null."""
    return F.isnotnull("filename") & F.isnotnull("start_ts")


def start_month_partitioning() -> dict[str, Column]:
    """Return the UTC start month partitioning, which co-locates a segment's versions and a record's duplicates."""
    return month_partitioning(utc_date(F.col("start_ts")))


class SegmentTable:
    """Persisted latest segment versions, derived from a full version log so batches can arrive in any order."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        partitioning = start_month_partitioning()
        latest_schema = f"{_VERSION_SCHEMA}, version_count bigint"
        self._versions = StoredTable(
            spark,
            base_dir,
            "segment_versions",
            _VERSION_SCHEMA,
            ["record_id"],
            partitioning,
        )
        self.newest = StoredTable(
            spark, base_dir, "segments", latest_schema, SEGMENT_KEY, partitioning
        )
        self.quarantine = StoredTable(
            spark, base_dir, "segment_quarantine", RECORDINGS.schema, ["record_id"]
        )

    def apply(self, recordings: DataFrame) -> None:
        """Ingest a batch of cleaned recordings. Rows without a segment key are quarantined with all source columns."""
        invalid_rows = (
            recordings.where(~has_segment_key())
            .select(*self.quarantine.columns)
            .distinct()
        )
        versions = recordings.where(has_segment_key()).select(*self._versions.columns)
        tasks = [
            lambda: self._upsert(versions),
            lambda: self.quarantine.insert_missing(invalid_rows),
        ]
        run_concurrently(recordings.sparkSession, tasks)

    def _upsert(self, versions: DataFrame) -> None:
        with cached(versions):
            self._versions.insert_missing(versions.distinct())
            history = self._versions.matching(versions, SEGMENT_KEY)
            self.newest.upsert(
                latest_per_key(
                    history, SEGMENT_KEY, ["record_id"], count_as="version_count"
                )
            )
