"""Build facts by joining recordings to the equipment periods valid on their start date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismart.functions.keys import date_key, instant_key
from seismart.operators.validity import join_valid_periods
from seismart.runtime import materialize
from seismart.warehouse.cleaning import PERIOD_DATE_COLUMNS
from seismart.warehouse.dimensions import with_station_keys
from seismart.warehouse.labels import with_label_keys
from seismart.warehouse.schema import (
    DATA_OBJECT,
    FACT_COLUMNS,
    MEASUREMENT_ROLES,
    TEMPORAL_COLUMNS,
    STATION_KEYS,
)

# Registry flag values indicating whether a period is still active.
ACTIVE, INACTIVE = "Sim", "Não"

STATION_JOIN_KEY = ("network", "station")
FACT_INPUT_COLUMNS = (
    "record_id",
    "filename",
    *STATION_JOIN_KEY,
    *TEMPORAL_COLUMNS,
    "tamanho",
    "npts",
    "delta",
    "sampling_rate",
    "calib",
)

_FACT_COLUMN_SOURCES = {
    "numero_de_pontos": "npts",
    "taxa_de_amostragem": "sampling_rate",
    "calibracao": "calib",
    DATA_OBJECT.key: "filename",
}


def open_end_date() -> Column:
    """Return the sentinel end date for open-ended periods, later than any possible input date."""
    return F.expr("make_date(99999, 12, 31)")


def get_valid_periods(periods: DataFrame) -> DataFrame:
    """Return the periods with a non-empty validity range, from ``data_inicio`` to ``valid_until`` inclusive.

    Active periods are treated as open-ended, regardless of their end date.
    """
    valid_until = F.when(F.col("ativa") == ACTIVE, open_end_date()).otherwise(
        F.col("data_fim")
    )
    return periods.withColumn("valid_until", valid_until).where(
        "data_inicio <= valid_until"
    )


def join_periods(
    recordings: DataFrame, periods: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each recording to every period of its station that was valid on its UTC start date."""
    return join_valid_periods(
        recordings,
        get_valid_periods(periods),
        STATION_JOIN_KEY,
        "start_date",
        "data_inicio",
        "valid_until",
        how,
    )


def build_joined_facts(recordings: DataFrame, periods: DataFrame) -> DataFrame:
    """Return one row per fact, with all columns from both inputs and the measures under their warehouse names."""
    return join_periods(recordings, periods).withColumns(
        {name: F.col(source) for name, source in _FACT_COLUMN_SOURCES.items()}
    )


def calendar_keys() -> dict[str, Column]:
    """Return the foreign key expressions for a fact's start and end timestamps and dates."""
    time_keys = {
        role.times.key: instant_key(F.col(role.instant)) for role in MEASUREMENT_ROLES
    }
    return time_keys | {
        role.dates.key: date_key(F.col(role.date)) for role in MEASUREMENT_ROLES
    }


def build_facts_with_station_keys(
    recordings: DataFrame, periods: DataFrame
) -> DataFrame:
    """Build facts with provider and configuration keys, hashed once per period rather than per fact."""
    return build_joined_facts(recordings, with_station_keys(periods))


def build_distinct_facts(recordings: DataFrame, periods: DataFrame) -> DataFrame:
    """Build facts with station keys from deduplicated recordings, one row per (record_id, registry_id)."""
    return build_facts_with_station_keys(
        recordings.select(*FACT_INPUT_COLUMNS).distinct(), periods
    )


def build_labelled_facts(recordings: DataFrame, periods: DataFrame) -> DataFrame:
    """Build facts with station and label keys. Labelling scans the facts twice, so the keyed periods are materialized."""
    keyed_periods = with_station_keys(periods).select(
        *STATION_JOIN_KEY, "registry_id", *PERIOD_DATE_COLUMNS, "ativa", *STATION_KEYS
    )
    return with_label_keys(build_joined_facts(recordings, materialize(keyed_periods)))


def recordings_from_facts(facts: DataFrame) -> DataFrame:
    """Reconstruct the source recordings of stored facts, limited to the columns that facts depend on."""
    return facts.withColumnsRenamed(_FACT_COLUMN_SOURCES).select(*FACT_INPUT_COLUMNS)


def build_measurement_fact(recordings: DataFrame, periods: DataFrame) -> DataFrame:
    """Build the fact table: eleven hashed foreign keys, five measures and the filename."""
    return (
        build_labelled_facts(recordings, periods)
        .withColumns(calendar_keys())
        .select(*FACT_COLUMNS)
    )
