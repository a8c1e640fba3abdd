"""Cube queries. ``data_dir`` may hold the raw inputs or a stored warehouse; the results are the same."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismart.operators.cuboids import (
    ALL,
    Aggregate,
    Cuboid,
    Grain,
    aggregate,
    hierarchy,
    lattice,
)
from seismart.operators.ranking import top_per_group
from seismart.runtime import materialize, create_scratch_dir
from seismart.sources.parquet import write_table
from seismart.warehouse import schema
from seismart.warehouse.cube import (
    DATE_HIERARCHY,
    MEASURES,
    PLACE_HIERARCHY,
    SENSOR_TYPE_GRAIN,
    TIME_HIERARCHY,
    MemberFilter,
    dice,
    query_cube,
)
from seismart.warehouse.sources import get_fact_source

_REGIONS = hierarchy(state="estado", city="cidade")
PLANNING_CUBOIDS = lattice(
    date_level=[DATE_HIERARCHY["month"], DATE_HIERARCHY["year"], ALL],
    place_level=[_REGIONS["city"], _REGIONS["state"], ALL],
    type_level=[SENSOR_TYPE_GRAIN, ALL],
)
SOUTHERN_BROADBAND_2024: MemberFilter = {
    "ano": lambda year: year == 2024,
    "tipo_resposta_sensor": lambda response_type: response_type == "BB",
    "latitude": lambda latitude: latitude < -5,
}

_EQUIPMENT = ("sensor", "tipo_resposta_sensor", "das")


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the facts with their date, time, provider and configuration dimension attributes."""
    place_columns = (
        "pais",
        "estado",
        "cidade",
        "localidade",
        "estacao",
        "rede",
        "latitude",
    )
    columns = (
        schema.DATA_OBJECT.key,
        *schema.STATION_KEYS,
        "start_date",
        "start_ts",
        "end_ts",
        *place_columns,
        *_EQUIPMENT,
    )
    return (
        get_fact_source(spark, data_dir)
        .facts_with(columns)
        .select(*columns, *schema.MEASURE_COLUMNS)
    )


def _roll_up(
    spark: SparkSession, data_dir: str, grains: Iterable[Grain], role: str = "start"
) -> DataFrame:
    return query_cube(
        get_fact_source(spark, data_dir), lattice(level_name=list(grains)), role=role
    )


def rollup_date(spark: SparkSession, data_dir: str, role: str = "start") -> DataFrame:
    """Roll up the measures by day, month, year and overall, using the start, end or collection date."""
    return _roll_up(spark, data_dir, [*DATE_HIERARCHY.values(), ALL], role)


def rollup_time(spark: SparkSession, data_dir: str, role: str = "start") -> DataFrame:
    """Roll up the measures by second, minute, hour of day and overall, using the start, end or collection time."""
    return _roll_up(spark, data_dir, [*TIME_HIERARCHY.values(), ALL], role)


def rollup_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the measures by station, locality, city, state and country."""
    return _roll_up(spark, data_dir, PLACE_HIERARCHY.values())


def cuboid_lattice(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cuboids: Sequence[Cuboid] = PLANNING_CUBOIDS,
) -> DataFrame:
    """Write the measures for every combination of date, place and sensor-type levels, partitioned by cuboid."""
    cube_df = query_cube(get_fact_source(spark, data_dir), cuboids)
    return write_table(
        cube_df,
        out_dir or create_scratch_dir(spark),
        "cuboids",
        partition_by=tuple(cuboids[0]),
    )


def cube_dice(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("estado", "mes", "hora"),
    where: MemberFilter = SOUTHERN_BROADBAND_2024,
    role: str = "start",
) -> DataFrame:
    """Filter dimension members with ``where`` and aggregate the measures by the levels in ``by``."""
    return dice(get_fact_source(spark, data_dir), by, where, role)


def measures_by_configuration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the measures by equipment configuration, including the earliest and latest start timestamps."""
    by = (schema.CONFIGURATION.key, *_EQUIPMENT)
    start_bounds = Aggregate("first_start", "min", "start_ts"), Aggregate(
        "last_start", "max", "start_ts"
    )
    return aggregate(
        get_fact_source(spark, data_dir).facts_with([*by, "start_ts"]),
        by,
        [*start_bounds, *MEASURES],
    )


def top_stations_by_state(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the top ``count`` stations by data volume in each state, with their share of the state total."""
    station_keys = ("estado", "estacao", "rede")
    facts_df = get_fact_source(spark, data_dir).facts_with(station_keys)
    agg_exprs = F.count("*").alias("fact_count"), F.zeroifnull(F.sum("tamanho")).alias(
        "size_sum"
    )
    station_totals_df = materialize(facts_df.groupBy(*station_keys).agg(*agg_exprs))
    state_totals_df = station_totals_df.groupBy(F.col("estado").alias("state")).agg(
        F.sum("size_sum").alias("state_size")
    )
    order_by = [
        F.desc("size_sum"),
        F.asc_nulls_last("estacao"),
        F.asc_nulls_last("rede"),
    ]
    ranked_df = top_per_group(
        station_totals_df, ["estado"], order_by, count, "station_rank"
    ).join(state_totals_df, F.expr("estado <=> state"))
    state_share = F.try_divide("size_sum", "state_size").alias("state_share")
    return ranked_df.select(
        "estado",
        "station_rank",
        "estacao",
        "rede",
        "fact_count",
        "size_sum",
        state_share,
    )
