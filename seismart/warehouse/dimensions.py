"""Build the dimensions derived from the input data. Each is deduplicated after cleaning and before hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismart.functions.keys import (
    SEPARATOR,
    date_key,
    instant_key,
    concat_key_values,
    sha256,
)
from seismart.functions.lexical import float_text
from seismart.functions.utc import date_parts, time_parts
from seismart.operators.ranking import latest_per_key
from seismart.warehouse.cleaning import COORDINATE_COLUMNS, PERIOD_DATE_COLUMNS
from seismart.warehouse.schema import CONFIGURATION, DATA_OBJECT, PROVIDER, Role

_EQUIPMENT_COLUMNS = (
    "sensor",
    "tipo_resposta_sensor",
    "num_serie_sensor",
    "das",
    "num_serie_das",
)


def station_hash_inputs(separator: str = SEPARATOR) -> dict[str, Column]:
    """Return the hash inputs for the provider key (station and coordinates) and configuration key (plus period dates)."""
    station_columns = [
        F.col("estacao"),
        F.col("rede"),
        *(float_text(F.col(name)) for name in COORDINATE_COLUMNS),
    ]
    return {
        PROVIDER.key: concat_key_values(*station_columns, separator=separator),
        CONFIGURATION.key: concat_key_values(
            *station_columns, *map(F.col, PERIOD_DATE_COLUMNS), separator=separator
        ),
    }


def with_station_keys(periods: DataFrame) -> DataFrame:
    """Add ``id_provedor`` and ``id_configuracao`` to cleaned periods."""
    return periods.withColumns(
        {name: sha256(hash_input) for name, hash_input in station_hash_inputs().items()}
    )


def build_provider_dimension(periods: DataFrame) -> DataFrame:
    """Build the dimension of stations with coordinates and location. Rows differing only in place names share a key."""
    stations = periods.select(
        "estado", "localidade", "cidade", "estacao", "rede", *COORDINATE_COLUMNS, "pais"
    ).distinct()
    return stations.withColumn(
        PROVIDER.key, sha256(station_hash_inputs()[PROVIDER.key])
    )


def build_configuration_dimension(periods: DataFrame) -> DataFrame:
    """Build the dimension of equipment per station and period. Instruments in the same period share a key."""
    columns = ("estacao", "rede", *_EQUIPMENT_COLUMNS, *PERIOD_DATE_COLUMNS, "ativa")
    keyed_periods = with_station_keys(
        periods.select(*columns, *COORDINATE_COLUMNS).distinct()
    )
    return keyed_periods.select(*columns, CONFIGURATION.key, PROVIDER.key)


def build_date_dimension(df: DataFrame, role: Role) -> DataFrame:
    """Build the dimension of distinct dates for ``role``. Null dates produce a single row of nulls."""
    dates = df.select(F.col(role.date).alias("data")).distinct()
    return dates.withColumns(
        {**date_parts(F.col("data")), role.dates.key: date_key(F.col("data"))}
    )


def time_attributes(role: Role) -> dict[str, Column]:
    """Return the time-of-day parts and the role's key, derived from the ``timestamp`` column."""
    return {
        **time_parts(F.col("timestamp")),
        role.times.key: instant_key(F.col("timestamp")),
    }


def build_time_dimension(df: DataFrame, role: Role) -> DataFrame:
    """Build the dimension of distinct timestamps for ``role``.

    It stores full timestamps, so it grows with the fact table. Null timestamps produce a single row of nulls.
    """
    return (
        df.select(F.col(role.instant).alias("timestamp"))
        .distinct()
        .withColumns(time_attributes(role))
    )


def build_data_object_dimension(recordings: DataFrame) -> DataFrame:
    """Return one row per file, with the metadata of its latest record and a record count."""
    records = recordings.select(
        "filename", "record_id", "title", "file_format", "channel"
    ).distinct()
    keyed_records = records.dropna(subset="filename").withColumnRenamed(
        "filename", DATA_OBJECT.key
    )
    return latest_per_key(
        keyed_records, [DATA_OBJECT.key], ["record_id"], count_as="record_count"
    ).drop("record_id")


def get_latest_file_metadata(recordings: DataFrame) -> DataFrame:
    """Return the latest metadata per file, keeping ``record_id`` as the version that an update must exceed."""
    records = recordings.select(
        "filename", "record_id", "title", "file_format", "channel"
    ).dropna(subset="filename")
    return latest_per_key(records, ["filename"], ["record_id"]).withColumnRenamed(
        "filename", DATA_OBJECT.key
    )
