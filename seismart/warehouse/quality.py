"""Data quality checks on the inputs, and source-to-fact reconciliation."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismart.functions.parsing import (
    UNKNOWN,
    finite,
    read_compact_date,
    read_decimal_comma,
    read_instant,
)
from seismart.functions.utc import MICROS_PER_SECOND
from seismart.operators.joins import skew_join, semi_join
from seismart.warehouse.cleaning import (
    COORDINATE_COLUMNS,
    TIMESTAMP_COLUMNS,
    PERIOD_DATE_COLUMNS,
)
from seismart.warehouse.facts import (
    ACTIVE,
    INACTIVE,
    STATION_JOIN_KEY,
    join_periods,
    get_valid_periods,
)

# An XSD type and a parser that returns null for non-conforming values.
DeclaredType = tuple[str, Callable[[Column], Column]]

RECORDING_TYPES: dict[str, DeclaredType] = {
    **dict.fromkeys(TIMESTAMP_COLUMNS.values(), ("dateTime", read_instant)),
    **dict.fromkeys(("delta", "sampling_rate", "calib"), ("decimal", finite)),
}
REGISTRY_TYPES: dict[str, DeclaredType] = {
    **dict.fromkeys(COORDINATE_COLUMNS.values(), ("decimal", read_decimal_comma)),
    **dict.fromkeys(PERIOD_DATE_COLUMNS.values(), ("date", read_compact_date)),
    "ativa": ("boolean", lambda text: F.when(text.isin(ACTIVE, INACTIVE), text)),
}

# Maximum deviation of spacing * rate from 1, and of the duration from the sample count (in samples).
SPACING_TOLERANCE = 0.000001
LENGTH_TOLERANCE = 1.5


def summarize_type_conformance(
    df: DataFrame, table_name: str, declared_types: Mapping[str, DeclaredType]
) -> DataFrame:
    """Count the null, unknown, valid and invalid values of each declared column in a single scan."""
    dtypes = dict(df.dtypes)

    def build_column_stats(
        name: str, xsd_type: str, parse: Callable[[Column], Column]
    ) -> Column:
        value = F.col(name)
        unknown_count = F.count_if(
            value == UNKNOWN if dtypes[name] == "string" else F.lit(False)
        )
        valid_count = F.count(parse(value))
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(xsd_type).alias("xsd_type"),
            F.count_if(value.isNull()).alias("null_count"),
            unknown_count.alias("unknown_count"),
            valid_count.alias("valid_count"),
            (F.count(value) - unknown_count - valid_count).alias("invalid_count"),
        )

    column_stats = F.array(
        *(
            build_column_stats(name, *declared_type)
            for name, declared_type in declared_types.items()
        )
    )
    return df.agg(column_stats.alias("columns")).select(F.inline("columns"))


def find_inconsistent_measures(recordings: DataFrame) -> DataFrame:
    """Return a (record_id, problem, filename) row for each consistency check that a recording fails."""
    sample_count = F.col("npts")
    rate = finite(F.col("sampling_rate"))
    spacing = finite(F.col("delta"))
    duration_seconds = (
        F.unix_micros("end_ts") - F.unix_micros("start_ts")
    ) / MICROS_PER_SECOND
    failure_conditions = {
        "no_samples": F.zeroifnull(sample_count) <= 0,
        "no_rate": F.zeroifnull(rate) <= 0,
        "delta_mismatch": F.abs(spacing * rate - 1) > SPACING_TOLERANCE,
        "ends_before_start": duration_seconds < 0,
        "length_mismatch": F.abs(duration_seconds * rate - (sample_count - 1.0))
        > LENGTH_TOLERANCE,
    }
    problem = F.explode(
        F.array(
            *(F.when(condition, name) for name, condition in failure_conditions.items())
        )
    )
    return (
        recordings.select("record_id", problem.alias("problem"), "filename")
        .dropna(subset="problem")
        .distinct()
    )


def find_unmatched_recordings(recordings: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the distinct recordings that match no period, each with the first applicable ``reason``."""
    unmatched_df = join_periods(recordings, periods, "left_anti").distinct()
    unmatched_df = skew_join(
        unmatched_df,
        periods.select("station", F.lit(True).alias("_code_known")).distinct(),
        ["station"],
    )
    unmatched_df = skew_join(
        unmatched_df,
        periods.select(*STATION_JOIN_KEY, F.lit(True).alias("_pair_known")).distinct(),
        STATION_JOIN_KEY,
    )
    reason = (
        F.when(F.isnull("start_ts"), "no_start")
        .when(F.isnull("station") | F.isnull("network"), "no_code")
        .when(F.isnull("_code_known"), "unknown_station")
        .when(F.isnull("_pair_known"), "wrong_network")
        .otherwise("no_valid_period")
    )
    return unmatched_df.select(*recordings.columns, reason.alias("reason"))


def reconcile(recordings: DataFrame, periods: DataFrame) -> DataFrame:
    """Reconcile row and sample counts per network: source, dropped, added by join fan-out, and loaded.

    All of a station's recordings on one day match the same periods, so the join runs on daily aggregates.
    """
    daily_totals = recordings.groupBy(*STATION_JOIN_KEY, "start_date").agg(
        F.count("*").alias("rows"),
        F.count_distinct("record_id").alias("records"),
        F.zeroifnull(F.sum("npts")).alias("points"),
    )
    daily_matches = (
        join_periods(daily_totals, periods, "left")
        .groupBy(*daily_totals.columns)
        .agg(F.count("registry_id").alias("matches"))
    )
    match_count = F.col("matches")
    multipliers = {
        "source": F.lit(1),
        "lost": (match_count == 0).cast("int"),
        "extra": F.greatest(match_count - 1, F.lit(0)),
        "fact": match_count,
    }
    source_rows, *other_totals = (
        F.sum(F.col(unit) * multiplier).alias(f"{name}_{unit}")
        for unit in ("rows", "points")
        for name, multiplier in multipliers.items()
    )
    duplicate_rows = F.sum(F.col("rows") - F.col("records")).alias("repeated_rows")
    return daily_matches.groupBy("network").agg(
        source_rows, duplicate_rows, *other_totals
    )


def find_registry_gaps(recordings: DataFrame, periods: DataFrame) -> DataFrame:
    """Find gaps before, between and after a station's periods that contain recordings, and count the dropped data.

    A registered station with no valid period has a single gap that is unbounded at both ends.
    Periods and recordings are first aggregated to one row per day, which bounds each station's window partition size.
    """
    records = recordings.select(
        "record_id", *STATION_JOIN_KEY, F.col("start_date").alias("day"), "npts"
    ).distinct()
    records = semi_join(
        records, periods.select(*STATION_JOIN_KEY).distinct(), STATION_JOIN_KEY
    )
    period_starts = get_valid_periods(periods).select(
        *STATION_JOIN_KEY, F.col("data_inicio").alias("day"), "valid_until"
    )
    daily_totals = (
        records.unionByName(period_starts, allowMissingColumns=True)
        .dropna(subset=[*STATION_JOIN_KEY, "day"])
        .groupBy(*STATION_JOIN_KEY, "day")
        .agg(
            F.count("record_id").alias("records"),
            F.sum("npts").alias("points"),
            F.max("valid_until").alias("until"),
        )
    )
    station_window = Window.partitionBy(*STATION_JOIN_KEY)
    covered_until = F.max("until").over(station_window.orderBy("day"))
    next_period_start = F.min(F.when(F.isnotnull("until"), F.col("day"))).over(
        station_window.orderBy(F.desc("day"))
    )
    return (
        daily_totals.withColumns(
            {
                "gap_from": F.date_add(covered_until, 1),
                "gap_to": F.date_sub(next_period_start, 1),
            }
        )
        .where("day >= gap_from OR gap_from IS NULL")
        .groupBy(*STATION_JOIN_KEY, "gap_from", "gap_to")
        .agg(
            F.count("*").alias("recorded_days"),
            F.sum("records").alias("lost_records"),
            F.zeroifnull(F.sum("points")).alias("lost_points"),
        )
    )
