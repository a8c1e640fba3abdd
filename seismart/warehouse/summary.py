"""Incrementally maintain a monthly summary of the latest segment versions by adding and retracting contributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismart.functions.parsing import finite
from seismart.runtime import materialize
from seismart.sources.stored import UNPARTITIONED, StoredTable
from seismart.warehouse.cleaning import SIZE_PER_SAMPLE
from seismart.warehouse.facts import join_periods
from seismart.warehouse.segments import (
    SEGMENT_KEY,
    start_month_partitioning,
    has_segment_key,
)

CELL_KEY = ("network", "ano", "mes")

_AVG_SOURCE_COLUMNS = {
    "delta_avg": "delta",
    "rate_avg": "sampling_rate",
    "calib_avg": "calib",
}
_VALUE_COLUMNS = ("npts", *_AVG_SOURCE_COLUMNS.values())
_SCALE_COLUMNS = tuple(f"{name}_scale" for name in _AVG_SOURCE_COLUMNS.values())
_TOTAL_COLUMNS = (
    "fact_count",
    *(f"{name}_{suffix}" for name in _VALUE_COLUMNS for suffix in ("sum", "count")),
)
_FIXED_POINT_TYPE = "decimal(38,17)"
_VERSION_SCHEMA = (
    "record_id bigint, filename string, start_ts timestamp, network string, npts bigint, delta double, "
    "sampling_rate double, calib double, facts bigint, refresh int"
)
_TOTAL_SCHEMA = ", ".join(
    [
        "network string, ano int, mes int, refresh int, fact_count bigint, npts_sum bigint, npts_count bigint",
        *(
            f"{name}_scale int, {name}_sum {_FIXED_POINT_TYPE}, {name}_count bigint"
            for name in _AVG_SOURCE_COLUMNS.values()
        ),
    ]
)


def _compute_scale(value: Column) -> Column:
    """Return the base-10 exponent, a multiple of four, that scales a double's magnitude to between 1 and 10,000."""
    return F.greatest(
        F.zeroifnull(F.floor(F.log10(F.abs(value)) / 4)) * 4, F.lit(-320)
    ).cast("int")


def _compute_contributions(versions: DataFrame) -> DataFrame:
    """Compute each version's contribution to its summary cell, weighted by the signed ``facts`` count.

    Subtracting doubles would leave rounding errors that dominate a cell's small values. Values are
    instead summed as decimals, bucketed by magnitude, so a retraction cancels its addition exactly.
    """
    fact_count = F.col("facts")
    contributions = {
        "fact_count": fact_count,
        "npts_sum": fact_count * F.col("npts"),
        "npts_count": F.when(F.isnotnull("npts"), fact_count),
    }
    for name in _AVG_SOURCE_COLUMNS.values():
        value = finite(F.col(name))
        contributions[f"{name}_scale"] = _compute_scale(value)
        contributions[f"{name}_sum"] = (
            value / F.pow(10.0, _compute_scale(value)) * fact_count
        ).cast(_FIXED_POINT_TYPE)
        contributions[f"{name}_count"] = F.when(F.isnotnull(value), fact_count)
    return versions.withColumns({**start_month_partitioning(), **contributions}).select(
        *CELL_KEY, *_SCALE_COLUMNS, *_TOTAL_COLUMNS
    )


class MonthlySummary:
    """Measures aggregated by network and start month over the facts of each segment's latest version.

    Every version is logged with the ID of the refresh that ingested it, and the totals store the ID
    of the last refresh they include. An interrupted refresh is therefore completed by the next one,
    and no version is double-counted.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        partitioning = start_month_partitioning()
        self._versions = StoredTable(
            spark,
            base_dir,
            "summary_versions",
            _VERSION_SCHEMA,
            ["record_id"],
            partitioning,
        )
        self._totals = StoredTable(
            spark, base_dir, "monthly_summary", _TOTAL_SCHEMA, CELL_KEY, UNPARTITIONED
        )
        # Each refresh writes its affected segment keys to its own partition to avoid scanning the log for them.
        touched_schema = "filename string, start_ts timestamp, refresh int"
        refresh_partitioning = {"refresh": F.col("refresh")}
        self._touched = StoredTable(
            spark,
            base_dir,
            "summary_segments",
            touched_schema,
            [*SEGMENT_KEY, "refresh"],
            refresh_partitioning,
        )

    def refresh(self, recordings: DataFrame, periods: DataFrame) -> None:
        """Add new versions from the cleaned recordings to the totals and retract the versions they supersede."""
        totals = self._totals.read()
        refresh_id = (totals.agg(F.max("refresh")).first()[0] or 0) + 1
        log_cols = ("record_id", *SEGMENT_KEY, "network", *_VALUE_COLUMNS)
        records = (
            recordings.where(has_segment_key())
            .select(*log_cols, "station", "start_date")
            .distinct()
        )
        matches_by_record = join_periods(records, periods, "left").groupBy(
            *records.columns
        )
        versions = materialize(
            matches_by_record.agg(
                F.count("registry_id").alias("facts"),
                F.lit(refresh_id).alias("refresh"),
            )
        )
        self._touched.insert_missing(versions)
        self._versions.insert_missing(versions)

        grouped = (
            _compute_contributions(self._changes(refresh_id))
            .unionByName(totals.drop("refresh"))
            .groupBy(*CELL_KEY, *_SCALE_COLUMNS)
        )
        updated_totals = grouped.agg(
            *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
            F.lit(refresh_id).alias("refresh"),
        )
        self._totals.merge(updated_totals, is_deletion=F.lit(False))

    def _changes(self, refresh_id: int) -> DataFrame:
        """Return the versions that became the latest in a refresh, plus superseded ones with ``facts`` negated."""
        history = self._versions.matching(
            self._touched.read().where(F.col("refresh") == refresh_id), SEGMENT_KEY
        )
        version = F.struct("record_id", "network", *_VALUE_COLUMNS, "facts")
        return (
            history.groupBy(*SEGMENT_KEY)
            .agg(
                F.max(version).alias("now"),
                F.max(F.when(F.col("refresh") < refresh_id, version)).alias("before"),
            )
            .where("now.record_id IS DISTINCT FROM before.record_id")
            .selectExpr("start_ts", "stack(2, 1, now, -1, before) AS (sign, version)")
            .where("version.facts > 0")
            .select("start_ts", "sign", "version.*")
            .withColumn("facts", F.col("facts") * F.col("sign"))
        )

    def read(self) -> DataFrame:
        """Return one summary row for each network and month that has facts."""
        total_points = F.when(F.sum("npts_count") > 0, F.sum("npts_sum"))
        averages = [
            F.try_divide(
                F.sum(F.col(f"{name}_sum") * F.pow(10.0, f"{name}_scale")),
                F.sum(f"{name}_count"),
            ).alias(avg_col)
            for avg_col, name in _AVG_SOURCE_COLUMNS.items()
        ]
        grouped = self._totals.read().where("fact_count > 0").groupBy(*CELL_KEY)
        sums = (total_points * SIZE_PER_SAMPLE).alias("size_sum"), total_points.alias(
            "points_sum"
        )
        return grouped.agg(F.sum("fact_count").alias("fact_count"), *sums, *averages)
