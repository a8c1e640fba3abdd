"""Data quality audits of the inputs and the star schema. Violations are returned as DataFrames, never raised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seismart.operators.audits import (
    find_foreign_key_violations,
    find_rollup_violations,
    null_report,
)
from seismart.rdf.observations import measure_violations
from seismart.rdf.ontology import Namespaces
from seismart.runtime import materialize, create_scratch_dir
from seismart.sources.inputs import RECORDINGS, REGISTRY_REVISIONS, STATION_REGISTRY
from seismart.sources.parquet import write_table
from seismart.warehouse import quality
from seismart.warehouse.build import Warehouse, build_star_dimensions, get_stored_table
from seismart.warehouse.cleaning import clean_registry
from seismart.warehouse.cube import ATTRIBUTES, PLACE_HIERARCHY
from seismart.warehouse.dimensions import build_provider_dimension
from seismart.warehouse.facts import (
    build_facts_with_station_keys,
    build_measurement_fact,
)
from seismart.warehouse.labels import with_harvest_labels
from seismart.warehouse.registry import (
    find_instrument_conflicts,
    find_period_overlaps,
    apply_registry_revisions,
)
from seismart.warehouse.schema import FACT, Table
from seismart.warehouse.sources import SourceData
from seismart.warehouse.status import deleted_on, build_status_history


def _read_dimensions(spark: SparkSession, folder: str) -> dict[Table, DataFrame]:
    """Read the eleven dimensions from a warehouse directory, even if its last build was interrupted."""
    return {
        table: get_stored_table(spark, folder, table).read() for table in ATTRIBUTES
    }


def dimension_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns with nulls in each of the eleven dimensions, and the dimensions without nulls.

    ``data_dir`` contains either a warehouse or the raw inputs.
    """
    if Warehouse.is_at(spark, data_dir):
        dimensions = _read_dimensions(spark, data_dir)
    else:
        data = SourceData(spark, data_dir)
        dimensions = build_star_dimensions(data.recordings, data.periods)
    return null_report({table.name: df for table, df in dimensions.items()})


def audit_many_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that do not match exactly one dimension row.

    A warehouse is checked as stored. For raw inputs, registry revisions are applied to the
    dimensions but not to the fact table, simulating an interrupted rebuild.
    """
    if Warehouse.is_at(spark, data_dir):
        facts, dimensions = get_stored_table(
            spark, data_dir, FACT
        ).read(), _read_dimensions(spark, data_dir)
    else:
        data = SourceData(spark, data_dir)
        revised = apply_registry_revisions(
            STATION_REGISTRY.read(spark, data_dir),
            REGISTRY_REVISIONS.read(spark, data_dir),
        )
        facts = build_measurement_fact(data.recordings, data.periods)
        dimensions = build_star_dimensions(
            data.recordings, materialize(clean_registry(revised))
        )
    return find_foreign_key_violations(
        facts, {table.key: df for table, df in dimensions.items()}
    )


def audit_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations and place names with multiple or missing parents in the rollup hierarchy."""
    levels = {
        name: (grain.path[-1], grain.path[-2])
        for name, grain in PLACE_HIERARCHY.items()
        if len(grain.path) > 1
    }
    return find_rollup_violations(
        build_provider_dimension(SourceData(spark, data_dir).periods), levels
    )


def audit_source_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source values that are null, unknown, valid and invalid for their declared datatype."""
    recordings, registry = (
        quality.summarize_type_conformance(
            table.read(spark, data_dir), table.name, declared_types
        )
        for table, declared_types in (
            (RECORDINGS, quality.RECORDING_TYPES),
            (STATION_REGISTRY, quality.REGISTRY_TYPES),
        )
    )
    return recordings.unionByName(registry)


def audit_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recordings whose sample count, sample rate, sampling interval and timestamps are inconsistent."""
    return quality.find_inconsistent_measures(SourceData(spark, data_dir).recordings)


def unmatched_recordings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine recordings that produce no fact row, and return each with its rejection reason."""
    data = SourceData(spark, data_dir)
    unmatched = quality.find_unmatched_recordings(data.recordings, data.periods).select(
        *RECORDINGS.types, "reason"
    )
    quarantined = write_table(
        unmatched, out_dir or create_scratch_dir(spark), "unmatched_recordings"
    )
    return quarantined.select("record_id", "filename", "network", "station", "reason")


def overlapping_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of overlapping registry periods, which cause recordings to be double-counted."""
    return find_period_overlaps(SourceData(spark, data_dir).periods)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source and fact totals by accounting for dropped and duplicated rows and samples."""
    data = SourceData(spark, data_dir)
    return quality.reconcile(data.recordings, data.periods)


def registry_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a known station has recordings but no valid registry period."""
    data = SourceData(spark, data_dir)
    return quality.find_registry_gaps(data.recordings, data.periods)


def instrument_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which the registry assigns one sensor to multiple stations, which suggests an unclosed period."""
    return find_instrument_conflicts(SourceData(spark, data_dir).periods)


def listed_while_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recordings whose file was marked as deleted on the collection date."""
    data = SourceData(spark, data_dir)
    collected = with_harvest_labels(data.recordings, data.harvests).select(
        "record_id", "filename", "data_coleta"
    )
    deleted = deleted_on(
        collected, "data_coleta", build_status_history(data.notices)
    ).distinct()
    return deleted.withColumnsRenamed(
        {"valid_from": "deleted_on", "valid_to": "restored_on"}
    )


def audit_observation_measures(
    spark: SparkSession, data_dir: str, namespaces: Namespaces = Namespaces()
) -> DataFrame:
    """Find observations that would be published with missing or multiple values for a cube measure."""
    data = SourceData(spark, data_dir)
    return measure_violations(
        build_facts_with_station_keys(data.recordings, data.periods), namespaces
    )
