"""Track whether files are live or deleted, handling late, duplicate and out-of-order status updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seismart.functions.parsing import normalize_text, read_date
from seismart.operators.joins import skew_join, semi_join, anti_join, union_all
from seismart.operators.ranking import latest_per_key
from seismart.operators.validity import join_valid_periods
from seismart.runtime import run_concurrently, materialize
from seismart.sources.inputs import STATUS_UPDATES
from seismart.sources.stored import StoredTable
from seismart.warehouse.facts import open_end_date
from seismart.warehouse.labels import DELETED, LIVE, STATUSES


def _is_valid_update() -> Column:
    has_status = F.coalesce(
        normalize_text(F.col("status")).isin(*STATUSES), F.lit(False)
    )
    return (
        F.isnotnull("filename")
        & has_status
        & F.isnotnull(read_date(F.col("update_date")))
    )


def clean_status_updates(updates: DataFrame) -> DataFrame:
    """Normalize and deduplicate updates, keeping those with a filename, a known status and a valid date."""
    cleaned_cols = {
        "status": normalize_text(F.col("status")),
        "update_date": read_date(F.col("update_date")),
    }
    return updates.where(_is_valid_update()).withColumns(cleaned_cols).distinct()


def get_latest_status_updates(updates: DataFrame) -> DataFrame:
    """Return each file's latest update and its ``update_count``. Date ties go to the highest ``update_id``."""
    return latest_per_key(
        updates, ["filename"], ["update_date", "update_id"], count_as="update_count"
    ).drop("update_id")


def get_deleted_files(updates: DataFrame) -> DataFrame:
    """Return the ``filename`` and ``status`` of currently deleted files."""
    return (
        get_latest_status_updates(updates)
        .where(F.col("status") == DELETED)
        .select("filename", "status")
    )


def with_status(df: DataFrame, updates: DataFrame) -> DataFrame:
    """Add the current ``status`` of each row's file. Only deleted files are joined; all others default to live."""
    return skew_join(df, materialize(get_deleted_files(updates)), ["filename"]).fillna(
        {"status": LIVE}
    )


def build_status_history(updates: DataFrame) -> DataFrame:
    """Build each file's SCD Type 2 status history as half-open [``valid_from``, ``valid_to``) periods.

    Updates are first deduplicated to one per file and day, which bounds the size of each window partition.
    """
    daily_updates = latest_per_key(
        updates, ["filename", "update_date"], ["update_id"]
    ).withColumnRenamed("update_date", "valid_from")
    file_window = Window.partitionBy("filename").orderBy("valid_from")
    changes = daily_updates.withColumn(
        "before", F.lag("status").over(file_window)
    ).where("before IS DISTINCT FROM status")
    return changes.select(
        "filename",
        "valid_from",
        F.lead("valid_from").over(file_window).alias("valid_to"),
        "status",
    )


def deleted_on(df: DataFrame, date_col: str, history: DataFrame) -> DataFrame:
    """Keep rows whose file was deleted as of ``date_col`` per ``build_status_history``, adding the period bounds."""
    last_day = F.coalesce(F.date_sub("valid_to", 1), open_end_date())
    deletions = (
        history.where(F.col("status") == DELETED)
        .drop("status")
        .withColumn("_last_day", last_day)
    )
    joined = join_valid_periods(
        df, materialize(deletions), ["filename"], date_col, "valid_from", "_last_day"
    )
    return joined.drop("_last_day")


def get_status_update_log(spark: SparkSession, base_dir: str) -> StoredTable:
    """Return the deduplicated log of all valid status updates received so far."""
    schema = "filename string, update_id bigint, status string, update_date date"
    return StoredTable(
        spark, base_dir, "status_notices", schema, ["filename", "update_id"]
    )


class StatusTable:
    """Persisted status of every known file.

    Statuses for a batch's files are recomputed from the full update log, so batches are idempotent and can
    arrive in any order. Updates for an unknown file are quarantined until it appears in the recordings.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        schema = "filename string, status string, update_date date, update_count bigint"
        self.statuses = StoredTable(
            spark, base_dir, "file_status", schema, ["filename"]
        )
        self.quarantine = StoredTable(
            spark,
            base_dir,
            "status_quarantine",
            f"{STATUS_UPDATES.schema}, reason string",
            ["filename", "update_id"],
        )
        self._notices = get_status_update_log(spark, base_dir)

    def apply(self, recordings: DataFrame, updates: DataFrame) -> None:
        """Ingest a batch of newly listed files and status updates."""
        valid_updates = clean_status_updates(updates)
        self._notices.insert_missing(valid_updates)
        listed_files = recordings.select("filename").dropna()
        updated_files = self.statuses.matching(valid_updates, ["filename"]).select(
            "filename"
        )
        files = materialize(listed_files.unionByName(updated_files).distinct())
        run_concurrently(
            files.sparkSession,
            [lambda: self._decide(files), lambda: self._quarantine(updates, files)],
        )

    def _decide(self, files: DataFrame) -> None:
        latest_statuses = skew_join(
            files,
            get_latest_status_updates(self._notices.matching(files, ["filename"])),
            ["filename"],
        )
        self.statuses.merge(
            latest_statuses.fillna({"status": LIVE, "update_count": 0}),
            is_deletion=F.lit(False),
        )

    def _quarantine(self, updates: DataFrame, files: DataFrame) -> None:
        pending_updates = self.quarantine.read().where("reason = 'unknown_file'")
        updates_by_reason = {
            "unusable": updates.where(~_is_valid_update()),
            "unknown_file": anti_join(
                updates.where(_is_valid_update()), files, ["filename"]
            ),
            "released": semi_join(pending_updates, files, ["filename"]),
        }
        changes = union_all(
            df.withColumn("reason", F.lit(reason))
            for reason, df in updates_by_reason.items()
        ).distinct()
        self.quarantine.merge(changes, is_deletion=F.col("reason") == "released")
