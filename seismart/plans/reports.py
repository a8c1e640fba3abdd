"""Reports on archive volume, data completeness and access permissions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seismart.operators.cuboids import ALL, Grain, aggregate, aggregate_cuboids, lattice
from seismart.operators.joins import union_all
from seismart.operators.ranking import latest_per_key
from seismart.runtime import create_scratch_dir
from seismart.sources.parquet import write_table
from seismart.warehouse import coverage, sketches
from seismart.warehouse.cube import DATE_HIERARCHY, MEASURE_NAMES, MEASURES
from seismart.warehouse.labels import LIVE, READER, with_harvest_labels
from seismart.warehouse.registry import compute_sensor_pools
from seismart.warehouse.schema import DATA_OBJECT
from seismart.warehouse.sources import SourceData
from seismart.warehouse.status import build_status_history, with_status


def _build_labelled_facts(source: SourceData) -> DataFrame:
    return with_status(
        with_harvest_labels(source.facts, source.harvests), source.notices
    )


def measures_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the measures separately by effective status, licence and permissions."""
    grains = [
        Grain("status", ("status",)),
        Grain("licence", ("tipo_licenca",)),
        Grain("permissions", ("papel_requerido", "anonymise")),
    ]
    return aggregate_cuboids(
        _build_labelled_facts(SourceData(spark, data_dir)),
        lattice(dimension_name=grains),
        MEASURES,
    )


def measures_by_data_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the measures by file, with the format and channel from each file's latest record."""
    source = SourceData(spark, data_dir)
    recordings_df = source.recordings.select(
        "filename", "record_id", "file_format", "channel"
    )
    latest_recordings_df = latest_per_key(recordings_df, ["filename"], ["record_id"])
    totals_df = aggregate(source.facts, ["filename"], MEASURES).join(
        latest_recordings_df, "filename", "left"
    )
    return totals_df.select(
        F.col("filename").alias(DATA_OBJECT.key),
        "file_format",
        "channel",
        *MEASURE_NAMES,
    )


def monthly_volume_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each network's monthly volume, running total, and month-over-month and year-over-year ratios."""
    facts_df = SourceData(spark, data_dir).facts
    size_sum = F.zeroifnull(F.sum("tamanho")).alias("size_sum")
    monthly_df = facts_df.groupBy(
        "network", F.trunc("start_date", "month").alias("month_start")
    ).agg(size_sum)
    month_window = Window.partitionBy("network").orderBy(
        F.year("month_start") * 12 + F.month("month_start")
    )

    def compute_growth_ratio(lag_months: int) -> Column:
        return F.try_divide(
            "size_sum",
            F.sum("size_sum").over(month_window.rangeBetween(-lag_months, -lag_months)),
        )

    return monthly_df.withColumns(
        {
            "size_to_date": F.sum("size_sum").over(month_window),
            "month_ratio": compute_growth_ratio(1),
            "year_ratio": compute_growth_ratio(12),
        }
    )


def collection_lag(
    spark: SparkSession, data_dir: str, late_after_days: int = 7
) -> DataFrame:
    """Summarize the lag in days from the end of recording to collection, by network and collection month."""
    source = SourceData(spark, data_dir)
    lag_df = with_harvest_labels(source.facts, source.harvests).withColumn(
        "lag", F.datediff("data_coleta", "end_date")
    )
    return (
        lag_df.groupBy(
            "network", F.trunc("data_coleta", "month").alias("collection_month")
        )
        .agg(
            F.count("lag").alias("fact_count"),
            F.avg("lag").alias("lag_avg"),
            F.max("lag").alias("lag_max"),
            F.count_if(F.col("lag") > late_after_days).alias("late_count"),
        )
        .where("fact_count > 0")
    )


def daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each day recorded by each station channel, counting overlaps once."""
    return coverage.compute_channel_availability(SourceData(spark, data_dir).recordings)


def recording_gaps(
    spark: SparkSession, data_dir: str, min_seconds: float = 2.0
) -> DataFrame:
    """Find the coverage gaps between recordings for each station channel."""
    return coverage.find_channel_outages(
        SourceData(spark, data_dir).recordings, min_seconds
    )


def status_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each file's status history as effective date ranges to support point-in-time lookups."""
    history_df = build_status_history(SourceData(spark, data_dir).notices)
    return write_table(
        history_df, out_dir or create_scratch_dir(spark), "status_history"
    )


def reader_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the live facts visible to the reader role, masking provenance columns unless ``anonymise`` is false."""
    facts_df = _build_labelled_facts(SourceData(spark, data_dir))
    visible_df = facts_df.where(
        (F.col("papel_requerido") == READER) & (F.col("status") == LIVE)
    )
    is_anonymised = F.coalesce("anonymise", F.lit(True))
    masked_columns = (
        F.when(~is_anonymised, F.col(name)).alias(name)
        for name in ("filename", "station", "latitude", "longitude")
    )
    catalog_df = visible_df.select(
        "start_date",
        "estado",
        "npts",
        "tipo_licenca",
        is_anonymised.alias("anonymised"),
        *masked_columns,
    )
    return write_table(
        catalog_df, out_dir or create_scratch_dir(spark), "reader_catalog"
    )


def equipment_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations connected by shared sensors, to trace how far a fault may have spread."""
    return compute_sensor_pools(SourceData(spark, data_dir).periods)


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct file and station counts by month, year and overall."""
    sketches_df = sketches.monthly_sketches(SourceData(spark, data_dir).facts)
    written_df = write_table(
        sketches_df, out_dir or create_scratch_dir(spark), "monthly_sketches"
    )
    month_grain = DATE_HIERARCHY["month"]

    def project_to_grain(grain: Grain) -> DataFrame:
        null_columns = {
            name: F.lit(None).cast("int")
            for name in month_grain.path
            if name not in grain.path
        }
        return written_df.withColumns({"level_name": F.lit(grain.name), **null_columns})

    return sketches.estimate_counts(
        union_all(map(project_to_grain, (month_grain, DATE_HIERARCHY["year"], ALL))),
        ["level_name", *month_grain.path],
    )


def approx_size_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the p50, p90 and p99 data object sizes in each network, for storage planning."""
    facts_df = SourceData(spark, data_dir).facts.dropna(subset="tamanho")
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "tamanho", [percentile / 100 for percentile in percentiles], int(1 / rank_error)
    )
    return facts_df.groupBy("network").agg(
        F.count("*").alias("fact_count"),
        F.min("tamanho").alias("size_min"),
        *(
            quantiles[index].alias(f"size_p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
        F.max("tamanho").alias("size_max"),
    )
