"""Parse the two raw inputs into typed columns and report unparseable values."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismart.functions.parsing import (
    null_if_unknown,
    read_compact_date,
    read_decimal_comma,
    read_instant,
    split_place,
)
from seismart.functions.utc import utc_date
from seismart.runtime import run_concurrently, materialize_and_aggregate
from seismart.sources.inputs import RECORDINGS, STATION_REGISTRY, InputTable
from seismart.sources.parquet import table_path, write_table

log = logging.getLogger(__name__)

# Data object size per sample, and the country shared by all stations.
SIZE_PER_SAMPLE = 32
COUNTRY = "Brasil"

# Mappings from cleaned column name to raw source column.
TIMESTAMP_COLUMNS = {"start_ts": "starttime", "end_ts": "endtime"}
COORDINATE_COLUMNS = {"latitude": "lat", "longitude": "lon", "altitude": "alt"}
PERIOD_DATE_COLUMNS = {"data_inicio": "data_inicio_greg", "data_fim": "data_fim_greg"}
_COLUMN_RENAMES = {
    "nome_da_rede": "rede",
    "tipo_bb_sp": "tipo_resposta_sensor",
    "sn_sensor": "num_serie_sensor",
    "sn_das": "num_serie_das",
}


class UnparseableValuesError(ValueError):
    """Raised in strict mode when an input has unparseable values or malformed records."""


def clean_recordings(recordings: DataFrame) -> DataFrame:
    """Add start and end timestamps, their UTC dates, and the size ``tamanho`` (null on 64-bit overflow)."""
    parsed_df = recordings.withColumns(
        {
            name: read_instant(F.col(source))
            for name, source in TIMESTAMP_COLUMNS.items()
        }
    )
    return parsed_df.withColumns(
        {
            "start_date": utc_date(F.col("start_ts")),
            "end_date": utc_date(F.col("end_ts")),
            "tamanho": F.try_multiply("npts", F.lit(SIZE_PER_SAMPLE)),
        }
    )


def clean_registry(registry: DataFrame) -> DataFrame:
    """Parse registry rows into equipment periods with coordinates, dates and location (locality to country).

    ``network`` and ``station`` copy the two codes to the column names used by recordings.
    """
    locality, city = split_place(F.col("localidade"))
    return registry.withColumns(
        {
            **{
                name: read_decimal_comma(F.col(source))
                for name, source in COORDINATE_COLUMNS.items()
            },
            **{
                name: read_compact_date(F.col(source))
                for name, source in PERIOD_DATE_COLUMNS.items()
            },
            "localidade": locality,
            "cidade": city,
            "pais": F.lit(COUNTRY),
            "network": F.col("sigla_da_rede"),
            "station": F.col("estacao"),
        }
    ).withColumnsRenamed(_COLUMN_RENAMES)


def count_unparseable(columns: Iterable[str]) -> Column:
    """Count how many of the given raw columns failed to parse in each ingested row."""
    return F.expr(" + ".join(f"int(unreadable.{name} IS NOT NULL)" for name in columns))


@dataclass(frozen=True)
class Ingestor:
    """Clean one input table and report its parse errors.

    ``sources`` maps each column that ``clean`` parses from text to its raw source column. With
    ``allows_unknown``, the ``???`` marker is treated as null rather than as a parse error.
    """

    table: InputTable
    clean: Callable[[DataFrame], DataFrame]
    sources: Mapping[str, str]
    allows_unknown: bool = False

    def __call__(
        self, spark: SparkSession, raw_dir: str, report_dir: str, strict: bool = False
    ) -> DataFrame:
        """Return the cleaned rows, with the raw text of unparseable values in an ``unreadable`` struct.

        The raw files are parsed once and the result is staged as Parquet for downstream steps.
        CSV records with the wrong number of fields are dropped. They and the unparseable values are
        reported in ``report_dir``, after which ``strict`` raises an error if any were found.
        """
        raw_df = self.table.read_raw(spark, raw_dir, malformed="_malformed")
        columns_to_cast = [
            name
            for name, dtype in raw_df.dtypes
            if dtype != self.table.types.get(name, "string")
        ]
        source_to_target = {
            **{name: name for name in columns_to_cast},
            **{source: name for name, source in self.sources.items()},
        }
        df = self.clean(
            self.table.typed(raw_df.withColumn("_raw", F.struct(*source_to_target)))
        )
        unparseable_values = F.struct(
            *(
                F.when(F.isnull(target), self._text(name)).alias(name)
                for name, target in source_to_target.items()
            )
        )
        df = df.withColumn("unreadable", unparseable_values).drop(
            "_raw", *self.sources.values()
        )
        error_metrics = F.struct(
            F.sum(F.when(F.isnull("_malformed"), count_unparseable(source_to_target))),
            F.count("_malformed"),
        )
        staged_df, error_counts = materialize_and_aggregate(df, error_metrics)

        df = staged_df.where("_malformed IS NULL").drop("_malformed")
        unparseable_df = df.where(count_unparseable(source_to_target) > 0).selectExpr(
            f"{self.table.row_id} AS row_id", "unreadable.*"
        )
        reports = {
            ("unreadable", "values"): unparseable_df.unpivot(
                "row_id", None, "column_name", "raw_text"
            ),
            ("malformed", "records"): staged_df.select(
                F.btrim("_malformed", F.lit("\r\n")).alias("raw_text")
            ),
        }

        def write_report(
            error_type: str, unit: str, errors_df: DataFrame, count: int | None
        ) -> str | None:
            write_table(
                errors_df.dropna(subset="raw_text"),
                report_dir,
                name := f"{error_type}_{self.table.name}",
            )
            return (
                f"{count} {error_type} {unit}, listed in {table_path(report_dir, name)}"
                if count
                else None
            )

        write_tasks = [
            partial(write_report, *report_key, errors_df, count)
            for (report_key, errors_df), count in zip(reports.items(), error_counts)
        ]
        if error_summary := " and ".join(
            filter(None, run_concurrently(spark, write_tasks))
        ):
            if strict:
                raise UnparseableValuesError(f"{self.table.name} has {error_summary}")
            log.info("%s has %s", self.table.name, error_summary)
        return df

    def _text(self, name: str) -> Column:
        raw_text = F.col(f"_raw.{name}").cast("string")
        return null_if_unknown(raw_text) if self.allows_unknown else raw_text


ingest_recordings = Ingestor(RECORDINGS, clean_recordings, TIMESTAMP_COLUMNS)
ingest_registry = Ingestor(
    STATION_REGISTRY,
    clean_registry,
    COORDINATE_COLUMNS | PERIOD_DATE_COLUMNS,
    allows_unknown=True,
)
