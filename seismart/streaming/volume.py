"""Maintain the daily recording volume for each network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismart.operators.cuboids import Aggregate, aggregate
from seismart.runtime import cached
from seismart.sources.stored import StoredTable, month_partitioning

_DAY_KEY = ("network", "start_date")
_RECORD_SCHEMA = "record_id bigint, network string, start_date date, npts bigint, tamanho bigint, sampling_rate double"
_DAY_SCHEMA = "network string, start_date date, record_count bigint, points_sum bigint, size_sum bigint, rate_avg double"
_MEASURES = (
    Aggregate("record_count", "count"),
    Aggregate("points_sum", "sum", "npts"),
    Aggregate("size_sum", "sum", "tamanho"),
    Aggregate("rate_avg", "avg", "sampling_rate"),
)


class DailyVolumeSink:
    """A sink that keeps a deduplicated record log and recomputes the affected daily aggregates from it."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        month_layout = month_partitioning(F.col("start_date"))
        year_layout = {"ano": F.year("start_date")}
        self._records = StoredTable(
            spark, folder, "volume_records", _RECORD_SCHEMA, ["record_id"], month_layout
        )
        self.days = StoredTable(
            spark, folder, "daily_volume", _DAY_SCHEMA, _DAY_KEY, year_layout
        )

    def __call__(self, recordings: DataFrame, batch_id: int) -> None:
        with cached(
            recordings.select(*self._records.columns).dropna(subset="start_date")
        ) as records:
            self._records.insert_missing(records.distinct())
            affected_records = self._records.matching(records, _DAY_KEY)
            self.days.upsert(aggregate(affected_records, _DAY_KEY, _MEASURES))
