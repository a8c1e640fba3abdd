"""Expose the cleaned input tables of a data directory as lazy DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from seismart.operators.star import DimensionJoin, star_join
from seismart.runtime import materialize
from seismart.sources import inputs
from seismart.warehouse import cube
from seismart.warehouse.build import Warehouse
from seismart.warehouse.cleaning import (
    PERIOD_DATE_COLUMNS,
    clean_recordings,
    clean_registry,
)
from seismart.warehouse.dimensions import with_station_keys
from seismart.warehouse.facts import STATION_JOIN_KEY, build_joined_facts
from seismart.warehouse.labels import build_label_dimensions, with_label_keys
from seismart.warehouse.schema import CONFIGURATION, PROVIDER, STATION_KEYS
from seismart.warehouse.status import clean_status_updates


class SourceData:
    """Input tables for the jobs. Each table is loaded lazily on first access."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark, self.folder = spark, data_dir

    def require_own_ids(self) -> SourceData:
        """Reject a batch without its own record IDs, since its rows would be mistaken for an earlier batch's."""
        if not inputs.RECORDINGS.has_own_ids(self.spark, self.folder):
            raise ValueError(
                f"the listing in {self.folder} has no record_id; load such files by landing_folder_load"
            )
        return self

    @cached_property
    def recordings(self) -> DataFrame:
        """The cleaned recordings."""
        return clean_recordings(inputs.RECORDINGS.read(self.spark, self.folder))

    @cached_property
    def periods(self) -> DataFrame:
        """The cleaned station registry."""
        return clean_registry(inputs.STATION_REGISTRY.read(self.spark, self.folder))

    @cached_property
    def harvests(self) -> DataFrame:
        """The collection runs."""
        return inputs.HARVESTS.read(self.spark, self.folder)

    @cached_property
    def notices(self) -> DataFrame:
        """The valid, deduplicated status updates."""
        return clean_status_updates(inputs.STATUS_UPDATES.read(self.spark, self.folder))

    @cached_property
    def facts(self) -> DataFrame:
        """Recordings joined to their valid periods, without dimension keys or labels."""
        return build_joined_facts(self.recordings, self.periods)

    def links_for(self, attributes: Sequence[str]) -> list[DimensionJoin]:
        """Return no dimension joins, since ``facts_with`` already applies them."""
        return []

    def facts_with(self, attributes: Sequence[str]) -> DataFrame:
        """Return facts with the same dimension attributes that a stored warehouse would provide.

        This takes fewer joins: dates and times come from the fact's own columns, and the station
        dimensions are pre-joined to the periods, so one join adds them all to the recordings.
        """
        requested_attrs = set(attributes)
        periods = self.periods
        if station_attrs := requested_attrs & {
            *STATION_KEYS,
            *cube.ATTRIBUTES[PROVIDER],
            *cube.ATTRIBUTES[CONFIGURATION],
        }:
            keyed_periods = with_station_keys(periods)
            base_periods = keyed_periods.select(
                *STATION_JOIN_KEY, *PERIOD_DATE_COLUMNS, "ativa", *STATION_KEYS
            )
            periods = materialize(
                star_join(
                    base_periods,
                    cube.get_dimension_links(
                        {PROVIDER: keyed_periods, CONFIGURATION: keyed_periods}
                    ),
                    station_attrs,
                )
            )
        facts = build_joined_facts(self.recordings, periods)
        if label_attrs := requested_attrs & cube.LABEL_ATTRIBUTES:
            facts = star_join(
                with_label_keys(facts),
                cube.get_dimension_links(build_label_dimensions(self.spark)),
                label_attrs,
            )
        return facts


def get_fact_source(spark: SparkSession, data_dir: str) -> cube.FactSource:
    """Return the warehouse in ``data_dir`` if one exists, otherwise fall back to the raw inputs."""
    return (
        Warehouse(spark, data_dir)
        if Warehouse.is_at(spark, data_dir)
        else SourceData(spark, data_dir)
    )
