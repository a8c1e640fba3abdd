"""OLAP cube over the star schema: attributes, hierarchies, measures and queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismart.functions.utc import date_parts, time_parts
from seismart.operators.cuboids import (
    Aggregate,
    Cuboid,
    Grain,
    grouping_columns,
    hierarchy,
    merge_cells,
    merge_cuboids,
    partial_cells,
)
from seismart.operators.star import DimensionJoin, star_join
from seismart.warehouse import schema
from seismart.warehouse.schema import Table


def _identity_mapping(*names: str) -> dict[str, str]:
    return {name: name for name in names}


# For each dimension, maps attribute names to the dimension's column names.
# When rows share a key, the row that sorts first by these columns, in this order, is used.
ATTRIBUTES: dict[Table, dict[str, str]] = {
    schema.PROVIDER: _identity_mapping(
        "pais",
        "estado",
        "cidade",
        "localidade",
        "estacao",
        "rede",
        "latitude",
        "longitude",
        "altitude",
    ),
    schema.CONFIGURATION: _identity_mapping(
        "sensor", "tipo_resposta_sensor", "das", "num_serie_sensor", "num_serie_das"
    ),
    schema.STATUS: _identity_mapping("status"),
    schema.LICENCE: {"tipo_licenca": "tipo"},
    schema.PERMISSIONS: _identity_mapping("papel_requerido", "anonimizacao_necessaria"),
    **{role.dates: {role.date: "data"} for role in schema.ROLES},
    **{role.times: {role.instant: "timestamp"} for role in schema.ROLES},
}
LABEL_ATTRIBUTES = {name for table in schema.LABEL_TABLES for name in ATTRIBUTES[table]}

DATE_HIERARCHY = hierarchy(year="ano", month="mes", day="dia")
TIME_HIERARCHY = hierarchy(hour="hora", minute="minuto", second="segundo")
PLACE_HIERARCHY = hierarchy(
    country="pais",
    state="estado",
    city="cidade",
    locality="localidade",
    station="id_provedor",
)
SENSOR_TYPE_GRAIN = Grain("type", ("tipo_resposta_sensor",))

MEASURES = (
    Aggregate("fact_count", "count"),
    Aggregate("size_sum", "sum", "tamanho"),
    Aggregate("points_sum", "sum", "numero_de_pontos"),
    Aggregate("delta_avg", "avg", "delta"),
    Aggregate("rate_avg", "avg", "taxa_de_amostragem"),
    Aggregate("calib_avg", "avg", "calibracao"),
)
MEASURE_NAMES = tuple(measure.name for measure in MEASURES)

# Maps attribute names to predicates. A fact must satisfy all of them.
MemberFilter = Mapping[str, Callable[[Column], Column]]


class FactSource(Protocol):
    """Source of facts for cube queries: the raw inputs or a stored warehouse."""

    def facts_with(self, attributes: Sequence[str]) -> DataFrame:
        """Return one row per fact, with at least the measures and the requested attributes.

        If present, ``ano`` and ``mes`` refer to the start date, and filters on them enable partition pruning.
        """

    def links_for(self, attributes: Sequence[str]) -> list[DimensionJoin]:
        """Return the dimension joins from ``facts_with`` that are best deferred until after aggregation."""


def find_dimensions_with_attributes(
    attributes: Sequence[str], among: Iterable[Table] = tuple(ATTRIBUTES)
) -> list[Table]:
    """Return the dimensions that provide at least one of ``attributes``."""
    return [
        table for table in among if not ATTRIBUTES[table].keys().isdisjoint(attributes)
    ]


def get_dimension_links(dimensions: Mapping[Table, DataFrame]) -> list[DimensionJoin]:
    """Return a join spec for each dimension. Only the two built from the registry can have duplicate keys."""
    return [
        DimensionJoin(
            df,
            table.key,
            ATTRIBUTES[table],
            unique=table.key not in schema.STATION_KEYS,
        )
        for table, df in dimensions.items()
    ]


def select_facts(
    source: FactSource,
    attributes: Sequence[str],
    filters: MemberFilter | None = None,
    role: str = "start",
) -> DataFrame:
    """Return the facts matching ``filters``, with ``attributes``. Date and time parts are derived from ``role``."""
    time_role = schema.get_role_by_name(role)
    filters = filters or {}
    required_columns, derived_columns = {*attributes, *filters}, {}
    for column, extract_parts in (
        (time_role.date, date_parts),
        (time_role.instant, time_parts),
    ):
        if parts := {
            name: part
            for name, part in extract_parts(F.col(column)).items()
            if name in required_columns
        }:
            derived_columns |= parts
            required_columns = required_columns - set(parts) | {column}
    facts = source.facts_with(sorted(required_columns))
    reusable_columns = facts.columns if time_role == schema.START else ()
    return _apply_filters(
        facts.withColumns(
            {
                name: part
                for name, part in derived_columns.items()
                if name not in reusable_columns
            }
        ),
        filters,
    )


def _apply_filters(df: DataFrame, filters: MemberFilter) -> DataFrame:
    for attribute, predicate in filters.items():
        df = df.where(predicate(F.col(attribute)))
    return df


def _pre_aggregate_facts(
    source: FactSource, group_by: Sequence[str], filters: MemberFilter, role: str
) -> DataFrame:
    """Compute partial aggregates at ``group_by`` grain or finer, aggregating by foreign key before joining dimensions."""
    deferred_joins = source.links_for([*group_by, *filters])
    dimension_attributes = {
        name for join in deferred_joins for name in join.attributes
    } & {*group_by, *filters}
    grouping_keys = list(
        dict.fromkeys(
            [
                *(name for name in group_by if name not in dimension_attributes),
                *(join.key for join in deferred_joins),
            ]
        )
    )
    facts = select_facts(
        source,
        grouping_keys,
        {
            name: predicate
            for name, predicate in filters.items()
            if name not in dimension_attributes
        },
        role,
    )
    cells = star_join(
        partial_cells(facts, grouping_keys, MEASURES),
        deferred_joins,
        dimension_attributes,
    )
    return _apply_filters(
        cells,
        {
            name: predicate
            for name, predicate in filters.items()
            if name in dimension_attributes
        },
    )


def dice(
    source: FactSource,
    group_by: Sequence[str],
    filters: MemberFilter | None = None,
    role: str = "start",
) -> DataFrame:
    """Aggregate the measures by ``group_by`` for the facts matching ``filters``."""
    return merge_cells(
        _pre_aggregate_facts(source, group_by, filters or {}, role), group_by, MEASURES
    )


def query_cube(
    source: FactSource,
    cuboids: Sequence[Cuboid],
    filters: MemberFilter | None = None,
    role: str = "start",
) -> DataFrame:
    """Compute the measures for every cell of ``cuboids`` in a single pass over the facts."""
    return merge_cuboids(
        _pre_aggregate_facts(source, grouping_columns(cuboids), filters or {}, role),
        cuboids,
        MEASURES,
    )
