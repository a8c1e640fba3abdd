"""Label facts with a status, licence, permissions and collection time.

The source listing does not include these, so the star schema assigns fixed placeholders by
row position. ``with_harvest_labels`` and ``status.with_status`` provide the actual values.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismart.functions.keys import date_key, instant_key, surrogate_key
from seismart.functions.parsing import parse_boolean
from seismart.functions.utc import utc_date
from seismart.operators.positions import RowIndexer, bucketize
from seismart.runtime import create_local_dataframe
from seismart.warehouse.dimensions import build_date_dimension, build_time_dimension
from seismart.warehouse.schema import COLLECTION, LICENCE, PERMISSIONS, STATUS, Table

LIVE, DELETED = "ativo", "apagado"
READER, ADMIN = "leitor", "admin"

# Placeholder labels. The last 10 facts are marked as deleted and the last 50 use the second licence.
# Permissions and collection time change at row positions 6,000 and 12,000.
STATUSES = (LIVE, DELETED)
STATUS_TAIL_ROWS = 10
LICENCES = (
    (
        "Creative Commons BY 2.0 Brasil",
        "Permite copiar, distribuir, exibir e executar a obra e criar trabalhos derivados, desde que seja dado crédito ao autor original.",
        "https://creativecommons.org/licenses/by/2.0/br/",
    ),
    (
        "MIT License",
        "Permite uso, cópia, modificação, fusão, publicação, distribuição, sublicenciamento e/ou venda do software, desde que mantido aviso.",
        "https://opensource.org/licenses/MIT",
    ),
)
LICENCE_TAIL_ROWS = 50
ACCESS_TERMS = ((READER, "nao"), (READER, "sim"), (ADMIN, "nao"))
COLLECTION_TIMES = (
    "2025-08-10 23:59:59.995000+00:00",
    "2025-08-15 12:30:33.995000+00:00",
    "2025-07-01 20:50:00.995000+00:00",
)
BAND_BOUNDARIES = (6_000, 12_000)

FACT_SORT_COLUMNS = ("record_id", "registry_id")

_COLLECTION_DATETIMES = tuple(map(datetime.fromisoformat, COLLECTION_TIMES))


def build_label_dimensions(spark: SparkSession) -> dict[Table, DataFrame]:
    """Build the five static label dimensions."""
    statuses = create_local_dataframe(spark, zip(STATUSES), "status string")
    licences = create_local_dataframe(
        spark, LICENCES, "tipo string, descricao string, link_acesso string"
    )
    permissions = create_local_dataframe(
        spark, ACCESS_TERMS, "papel_requerido string, anonimizacao_necessaria string"
    )
    collection_times = create_local_dataframe(
        spark,
        [(ts, ts.date()) for ts in _COLLECTION_DATETIMES],
        "tempo_coleta timestamp, data_coleta date",
    )
    return {
        STATUS: statuses.withColumn(STATUS.key, surrogate_key(F.col("status"))),
        LICENCE: licences.withColumn(LICENCE.key, surrogate_key(F.col("tipo"))),
        PERMISSIONS: permissions.withColumn(
            PERMISSIONS.key, surrogate_key(*map(F.col, permissions.columns))
        ),
        COLLECTION.dates: build_date_dimension(collection_times, COLLECTION),
        COLLECTION.times: build_time_dimension(collection_times, COLLECTION),
    }


def with_positional_labels(facts: DataFrame) -> DataFrame:
    """Add each fact's ``row_index`` in source order and the placeholder labels for that position."""
    indexer = RowIndexer(facts, FACT_SORT_COLUMNS)

    def assign_label(boundaries, values) -> Column:
        return bucketize(
            F.col("row_index"), boundaries, [F.lit(value) for value in values]
        )

    return indexer.exact("row_index").withColumns(
        {
            "status": assign_label([indexer.total - STATUS_TAIL_ROWS], STATUSES),
            "tipo_licenca": assign_label(
                [indexer.total - LICENCE_TAIL_ROWS], (name for name, *_ in LICENCES)
            ),
            "papel_requerido": assign_label(
                BAND_BOUNDARIES, (role for role, _ in ACCESS_TERMS)
            ),
            "anonimizacao_necessaria": assign_label(
                BAND_BOUNDARIES, (anonymise for _, anonymise in ACCESS_TERMS)
            ),
            "data_coleta": assign_label(
                BAND_BOUNDARIES, (ts.date().isoformat() for ts in _COLLECTION_DATETIMES)
            ).cast("date"),
            "tempo_coleta": assign_label(BAND_BOUNDARIES, COLLECTION_TIMES).cast(
                "timestamp"
            ),
        }
    )


def _label_keys(position: Column, row_count: int) -> dict[str, Column]:
    """Return the label keys for a row position. Each is one of a few literals that Spark hashes once at planning time."""
    collection_times = [F.lit(text).cast("timestamp") for text in COLLECTION_TIMES]
    return {
        STATUS.key: bucketize(
            position,
            [row_count - STATUS_TAIL_ROWS],
            [surrogate_key(F.lit(status)) for status in STATUSES],
        ),
        LICENCE.key: bucketize(
            position,
            [row_count - LICENCE_TAIL_ROWS],
            [surrogate_key(F.lit(name)) for name, *_ in LICENCES],
        ),
        PERMISSIONS.key: bucketize(
            position,
            BAND_BOUNDARIES,
            [surrogate_key(*map(F.lit, terms)) for terms in ACCESS_TERMS],
        ),
        COLLECTION.dates.key: bucketize(
            position,
            BAND_BOUNDARIES,
            [date_key(utc_date(ts)) for ts in collection_times],
        ),
        COLLECTION.times.key: bucketize(
            position, BAND_BOUNDARIES, [instant_key(ts) for ts in collection_times]
        ),
    }


def default_label_keys() -> dict[str, Column]:
    """Return the label keys for incrementally added facts: those of a row in the last band but before the tail rows."""
    return _label_keys(F.lit(BAND_BOUNDARIES[-1]), 2 * BAND_BOUNDARIES[-1])


def with_label_keys(facts: DataFrame) -> DataFrame:
    """Add the five foreign keys of the placeholder labels, without global row numbering or a full shuffle."""
    indexer = RowIndexer(facts, FACT_SORT_COLUMNS)
    boundaries = [
        *BAND_BOUNDARIES,
        indexer.total - LICENCE_TAIL_ROWS,
        indexer.total - STATUS_TAIL_ROWS,
    ]
    indexed_facts = indexer.relative_to(boundaries, "_position")
    return indexed_facts.withColumns(
        _label_keys(F.col("_position"), indexer.total)
    ).drop("_position")


def with_harvest_labels(facts: DataFrame, harvests: DataFrame) -> DataFrame:
    """Add the collection time, licence and permissions from each fact's harvest, or nulls if none matches."""
    harvest_labels = harvests.select(
        "harvest_id",
        F.col("collected_at").alias("tempo_coleta"),
        utc_date(F.col("collected_at")).alias("data_coleta"),
        "tipo_licenca",
        "papel_requerido",
        parse_boolean(F.col("anonimizacao_necessaria")).alias("anonymise"),
    )
    return facts.join(harvest_labels, "harvest_id", "left")
