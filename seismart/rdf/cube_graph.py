"""Queries over a data cube represented as RDF triples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismart.functions.iri import is_type_predicate
from seismart.functions.lexical import XSD_CHECKS
from seismart.functions.parsing import finite, read_date, read_integer
from seismart.operators.joins import skew_join
from seismart.rdf.ontology import PROVIDER, STATION, Level, Namespaces


def get_iri_edges(triples_df: DataFrame, predicates: Sequence[str]) -> DataFrame:
    """Return (source, target) edges for triples with an IRI object and one of the given predicates."""
    links_df = triples_df.where(
        F.col("predicate").isin(*predicates) & (F.col("object_kind") == "iri")
    )
    return links_df.selectExpr("subject AS source", "object AS target")


def _parse_decimal(text: Column) -> Column:
    return F.when(XSD_CHECKS["decimal"](text), finite(text.try_cast("double")))


def build_observation_table(
    triples_df: DataFrame, observation_class: str, namespaces: Namespaces
) -> DataFrame:
    """Pivot triples into one typed row per observation. Missing, invalid or conflicting values become null.

    A property has a single distinct value exactly when its min equals its max, so one aggregation is enough.
    """
    properties = {
        "station": (STATION.term, lambda text: text),
        "obs_date": ("date", read_date),
        "sampling_rate": ("samplingRate", _parse_decimal),
        "points": ("numberOfPoints", read_integer),
    }
    predicate = F.col("predicate")
    text = F.col("object")
    is_observation_type = is_type_predicate(predicate) & (text == observation_class)
    agg_exprs = []
    for column_name, (term, parse) in properties.items():
        value = F.when(predicate == namespaces.terms + term, text)
        agg_exprs.append(
            parse(F.when(F.min(value) == F.max(value), F.min(value))).alias(column_name)
        )
    return (
        triples_df.where(
            is_observation_type
            | predicate.isin(
                [namespaces.terms + term for term, _ in properties.values()]
            )
        )
        .groupBy(F.col("subject").alias("observation"))
        .agg(F.bool_or(is_observation_type).alias("is_observation"), *agg_exprs)
        .where("is_observation")
        .select(
            "observation",
            *properties,
            F.expr(
                " AND ".join(f"{column_name} IS NOT NULL" for column_name in properties)
            ).alias("is_complete"),
        )
    )


def aggregate_points_by_place(
    triples_df: DataFrame, namespaces: Namespaces, level: Level
) -> DataFrame:
    """Aggregate observation, station and sample counts by ``place`` at a hierarchy level above the station.

    The small place hierarchy is flattened first, so the observations are joined to it only once.
    """
    namespace = namespaces.terms
    first_rollup, *remaining_rollups = (
        namespace + lower_level.rollup
        for lower_level in PROVIDER.levels[: PROVIDER.levels.index(level)]
    )
    places_df = (
        get_iri_edges(triples_df, [first_rollup]).toDF("station", "place").distinct()
    )
    for rollup in remaining_rollups:
        parents_df = (
            get_iri_edges(triples_df, [rollup]).toDF("place", "parent").distinct()
        )
        places_df = (
            places_df.join(parents_df, "place")
            .select("station", F.col("parent").alias("place"))
            .distinct()
        )

    point_triples_df = triples_df.where(
        F.col("predicate") == namespace + "numberOfPoints"
    ).withColumnRenamed("subject", "observation")
    points_df = point_triples_df.groupBy("observation").agg(
        F.max(read_integer(F.col("object"))).alias("points")
    )
    observations_df = (
        get_iri_edges(triples_df, [namespace + STATION.term])
        .toDF("observation", "station")
        .distinct()
    )
    joined_df = skew_join(
        skew_join(observations_df, points_df, ["observation"]),
        places_df,
        ["station"],
        "inner",
    )
    # Use separate grouping sets so each observation and each station is counted once per place.
    grouped = joined_df.groupingSets(
        [["place", "observation", "points"], ["place", "station"]],
        "place",
        "observation",
        "points",
        "station",
    )
    return (
        grouped.count()
        .groupBy("place")
        .agg(
            F.count("observation").alias("observation_count"),
            F.count("station").alias("station_count"),
            F.zeroifnull(F.sum("points")).alias("points_sum"),
        )
    )
