"""Apply station registry revisions and run registry-only analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismart.functions.parsing import UNKNOWN
from seismart.operators import intervals
from seismart.operators.components import connected_components
from seismart.operators.joins import skew_join
from seismart.operators.nearest import nearest_sites
from seismart.operators.ranking import latest_per_key
from seismart.operators.validity import join_valid_periods
from seismart.runtime import materialize
from seismart.sources.inputs import SHEET_HEADERS, SHEET_SCHEMA
from seismart.sources.stored import StoredTable
from seismart.warehouse.facts import STATION_JOIN_KEY, open_end_date, get_valid_periods

INSTRUMENT_KEY = ("sensor", "num_serie_sensor")

_ROW_COLUMNS = ("registry_id", *SHEET_HEADERS, "revision_id")


def _original_versions(registry: DataFrame) -> DataFrame:
    return registry.withColumns(
        {"revision_id": F.lit(None).cast("bigint"), "is_deleted": F.lit(False)}
    )


def _revised_versions(revisions: DataFrame) -> DataFrame:
    valid_revisions = revisions.where(F.col("change_kind").isin("upsert", "delete"))
    return valid_revisions.select(
        *_ROW_COLUMNS, (F.col("change_kind") == "delete").alias("is_deleted")
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions, ["registry_id"], ["revision_id"])


def drop_tombstones(versions: DataFrame) -> DataFrame:
    """Return the registry rows in ``versions`` that are not marked as deleted."""
    return versions.where("NOT is_deleted").select(*_ROW_COLUMNS)


def apply_registry_revisions(registry: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply all revisions to the registry. Each row carries its latest ``revision_id``, or null if unrevised."""
    return drop_tombstones(
        _get_latest_versions(
            _original_versions(registry).unionByName(_revised_versions(revisions))
        )
    )


class StoredRegistry:
    """Persisted station registry. Tombstones prevent late-arriving older revisions from restoring deleted rows."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        schema = f"registry_id bigint, {SHEET_SCHEMA}, revision_id bigint, is_deleted boolean"
        self._table = StoredTable(
            spark, base_dir, "registry_versions", schema, ["registry_id"]
        )

    def load(self, registry: DataFrame) -> None:
        """Insert the registry rows that are not stored yet."""
        self._table.insert_missing(_original_versions(registry))

    def apply(self, revisions: DataFrame) -> DataFrame:
        """Upsert revisions, ignoring stale ones, and return the current versions of the rows they refer to."""
        incoming = _revised_versions(revisions)
        self._table.upsert(
            _get_latest_versions(
                incoming.unionByName(self._table.matching(incoming, ["registry_id"]))
            )
        )
        return self._table.matching(incoming, ["registry_id"])

    def read(self) -> DataFrame:
        """Return the current registry, excluding tombstones."""
        return drop_tombstones(self._table.read())


def find_period_overlaps(periods: DataFrame) -> DataFrame:
    """Return each station's pairs of overlapping periods, with the date range of the overlap.

    Two periods overlap if and only if one starts within the other, so start dates are matched to
    periods with the same range join that is used for recordings.
    """
    valid_periods = get_valid_periods(periods).select(
        *STATION_JOIN_KEY, "registry_id", "data_inicio", "valid_until"
    )
    later_periods = valid_periods.toDF(
        *STATION_JOIN_KEY, "later_id", "overlap_from", "later_until"
    )
    pairs = join_valid_periods(
        later_periods,
        valid_periods,
        STATION_JOIN_KEY,
        "overlap_from",
        "data_inicio",
        "valid_until",
    )
    overlap_to = F.nullif(F.least("valid_until", "later_until"), open_end_date())
    return pairs.where("data_inicio < overlap_from OR registry_id < later_id").select(
        F.least("registry_id", "later_id").alias("first_id"),
        F.greatest("registry_id", "later_id").alias("second_id"),
        F.col("station").alias("estacao"),
        F.col("network").alias("sigla_da_rede"),
        "overlap_from",
        overlap_to.alias("overlap_to"),
        (F.datediff(overlap_to, "overlap_from") + 1).alias("overlap_days"),
    )


def has_instrument_key() -> Column:
    """Return a predicate for periods with both a known sensor model and a known serial number."""
    has_model, has_serial = (
        ~F.coalesce(name, F.lit("")).isin("", UNKNOWN) for name in INSTRUMENT_KEY
    )
    return has_model & has_serial


def find_instrument_conflicts(periods: DataFrame) -> DataFrame:
    """Return the date ranges in which an instrument is registered at multiple stations, with the station count."""
    bounds = F.unix_date("data_inicio").alias("start"), (
        F.unix_date("valid_until") + 1
    ).alias("end")
    deployments = (
        get_valid_periods(periods)
        .where(has_instrument_key())
        .dropna(subset=list(STATION_JOIN_KEY))
    )
    deployments = deployments.select(
        *INSTRUMENT_KEY, *STATION_JOIN_KEY, *bounds, F.lit(1).alias("periods")
    )
    overlaps = intervals.overlap_depths(
        intervals.merge_intervals(
            deployments, [*INSTRUMENT_KEY, *STATION_JOIN_KEY], 1, "periods"
        ),
        INSTRUMENT_KEY,
    )
    return overlaps.where("depth > 1").select(
        *INSTRUMENT_KEY,
        F.date_from_unix_date("start").alias("first_day"),
        F.nullif(F.date_from_unix_date(F.col("end") - 1), open_end_date()).alias(
            "last_day"
        ),
        F.col("depth").alias("station_count"),
    )


def compute_sensor_pools(periods: DataFrame) -> DataFrame:
    """Assign each station to a pool: a connected component of stations linked by shared instruments.

    A station's node ID is its minimum ``registry_id``. It is linked only to the minimum node of each
    of its instruments, which yields the same components as linking all pairs.
    """
    station_key = ["estacao", "sigla_da_rede"]
    instrument = F.when(has_instrument_key(), F.struct(*INSTRUMENT_KEY)).alias(
        "instrument"
    )
    deployments = periods.dropna(subset=station_key).select(
        *station_key, "registry_id", instrument
    )
    stations = materialize(
        deployments.groupBy(*station_key).agg(F.min("registry_id").alias("node"))
    )
    instrument_nodes = materialize(
        skew_join(deployments.dropna(), stations, station_key)
        .select("instrument", "node")
        .distinct()
    )
    min_nodes = instrument_nodes.groupBy("instrument").agg(F.min("node").alias("home"))
    components = connected_components(
        skew_join(instrument_nodes, min_nodes, ["instrument"], "inner"), "node", "home"
    )

    instrument_counts = min_nodes.groupBy(F.col("home").alias("node")).agg(
        F.count("*").alias("instruments")
    )
    members = stations.join(components, "node", "left").withColumn(
        "pool_id", F.coalesce("component", "node")
    )
    pools = (
        members.join(instrument_counts, "node", "left")
        .groupBy("pool_id")
        .agg(
            F.count("*").alias("station_count"),
            F.zeroifnull(F.sum("instruments")).alias("instrument_count"),
        )
    )
    return skew_join(members, pools, ["pool_id"]).select(
        *station_key, "pool_id", "station_count", "instrument_count"
    )


def impute_states(periods: DataFrame) -> DataFrame:
    """For each row with valid coordinates but no state, return the nearest donor row's ID, state and distance."""
    coord_cols = ["latitude", "longitude"]
    geolocated = periods.where("abs(latitude) <= 90 AND abs(longitude) <= 180")
    missing_state = geolocated.where("estado IS NULL").select(
        "registry_id", *coord_cols
    )
    donors = geolocated.where("estado IS NOT NULL").select(
        F.col("registry_id").alias("donor_id"), "estado", *coord_cols
    )
    nearest = nearest_sites(missing_state, donors, "donor_id").join(
        donors.select("donor_id", "estado"), "donor_id"
    )
    return skew_join(missing_state, nearest, coord_cols).select(
        "registry_id", "donor_id", "estado", "distance_km"
    )
