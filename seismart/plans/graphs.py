"""Jobs that merge, export, query and audit external RDF graphs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismart.operators.frequent import frequent_values
from seismart.operators.joins import skew_join
from seismart.operators.paths import transitive_closure
from seismart.rdf import cube_graph, graphs, ontology
from seismart.rdf.mapping import PREFIXES
from seismart.rdf.ontology import Namespaces
from seismart.rdf.triples import TRIPLE_COLUMNS
from seismart.runtime import run_concurrently, materialize, create_scratch_dir
from seismart.sources import files
from seismart.sources.inputs import GRAPH_TRIPLES
from seismart.sources.parquet import write_table
from seismart.sources.rdf_files import (
    NTRIPLES,
    TURTLE,
    read_graph_lines,
    read_terms,
    write_graph,
)

PREVIOUS_RELEASE = "release_1"
CURRENT_RELEASE = "release_2"
GAZETTEER = "gazetteer"

_GRAPH_KEYS = ("graph_name",)


def _load_graphs(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Load the triples of the given graphs, or of all graphs if no names are given."""
    triples_df = GRAPH_TRIPLES.read(spark, data_dir).toDF("graph_name", *TRIPLE_COLUMNS)
    return triples_df.where(F.col("graph_name").isin(*names)) if names else triples_df


def graph_union(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    format: str = NTRIPLES,
) -> DataFrame:
    """Write the deduplicated union of all graphs, keeping blank nodes scoped to their source graph."""
    merged_df = materialize(graphs.merge_graphs(_load_graphs(spark, data_dir)))
    write_graph(
        merged_df, files.join(out_dir or create_scratch_dir(spark), "merged"), format
    )
    return merged_df


def ntriples_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write N-Triples files partitioned by graph, and return the written lines."""
    output_path = files.join(out_dir or create_scratch_dir(spark), "ntriples")
    write_graph(_load_graphs(spark, data_dir), output_path, NTRIPLES, _GRAPH_KEYS)
    return read_graph_lines(spark, output_path, _GRAPH_KEYS)


def turtle_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write Turtle files partitioned by graph, with one block per subject, and return the written terms."""
    output_path = files.join(out_dir or create_scratch_dir(spark), "turtle")
    write_graph(_load_graphs(spark, data_dir), output_path, TURTLE, _GRAPH_KEYS)
    terms_df = read_terms(spark, output_path, TURTLE, _GRAPH_KEYS)
    block_keys = ["graph_name", "subject_term"]
    return skew_join(
        terms_df,
        terms_df.groupBy(*block_keys).agg(F.count("*").alias("block_size")),
        block_keys,
    )


def graph_delta(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    old: str = PREVIOUS_RELEASE,
    new: str = CURRENT_RELEASE,
    format: str = NTRIPLES,
) -> DataFrame:
    """Write the deletes and inserts that update a triple store from release ``old`` to release ``new``."""
    out_dir = out_dir or create_scratch_dir(spark)
    changes_df = materialize(
        graphs.diff_graphs(_load_graphs(spark, data_dir), old, new)
    )
    write_tasks = [
        partial(
            write_graph,
            changes_df.where(F.col("change_kind") == kind),
            files.join(out_dir, kind),
            format,
        )
        for kind in ("delete", "insert")
    ]
    run_concurrently(spark, write_tasks)
    return changes_df


def graph_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each graph's triples, subjects, objects and literals, overall and per predicate."""
    return graphs.profile_graphs(_load_graphs(spark, data_dir))


def graph_to_table(
    spark: SparkSession,
    data_dir: str,
    graph: str = CURRENT_RELEASE,
    observation_class: str = PREFIXES["ex"] + "Observation",
    namespaces: Namespaces = Namespaces(),
) -> DataFrame:
    """Pivot a published cube's observations into typed rows, flagging missing, invalid or conflicting values."""
    return cube_graph.build_observation_table(
        _load_graphs(spark, data_dir, graph), observation_class, namespaces
    )


def graph_rollup_query(
    spark: SparkSession,
    data_dir: str,
    graph: str = CURRENT_RELEASE,
    namespaces: Namespaces = Namespaces(),
) -> DataFrame:
    """Follow the roll-up links from observations to states, and sum the sample counts by state."""
    state_totals_df = cube_graph.aggregate_points_by_place(
        _load_graphs(spark, data_dir, graph), namespaces, ontology.STATE
    )
    return state_totals_df.withColumnRenamed("place", "state_iri")


def audit_dangling_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links whose target never appears as a subject."""
    return graphs.find_dangling_links(_load_graphs(spark, data_dir))


def audit_literal_datatypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the literals whose lexical form is invalid for their datatype."""
    return graphs.summarize_literal_validity(_load_graphs(spark, data_dir))


def hierarchy_closure(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = (CURRENT_RELEASE, GAZETTEER),
    namespaces: Namespaces = Namespaces(),
) -> DataFrame:
    """Compute the transitive closure of a ragged place hierarchy, so that roll-ups can skip levels."""
    rollup_predicates = [
        namespaces.terms + level.rollup
        for level in ontology.PROVIDER.levels
        if level.rollup
    ]
    edges_df = cube_graph.get_iri_edges(
        _load_graphs(spark, data_dir, *names),
        [PREFIXES["ex"] + "within", *rollup_predicates],
    )
    return transitive_closure(edges_df).toDF("member", "ancestor", "hops")


def resource_descriptions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each resource's bounded description, and return its triple count, blank node count and nesting depth."""
    triples_df = _load_graphs(spark, data_dir)
    resource_keys = ["graph_name", "resource"]
    reachable_df = graphs.find_reachable_blank_nodes(triples_df)
    descriptions_df = graphs.build_bounded_descriptions(triples_df, reachable_df)
    written_df = write_table(
        descriptions_df, out_dir or create_scratch_dir(spark), "descriptions"
    )
    triple_counts_df = written_df.groupBy(*resource_keys).agg(
        F.count("*").alias("triple_count")
    )
    blank_node_stats_df = reachable_df.groupBy(*resource_keys).agg(
        F.count("*").alias("blank_count"), F.max("hops").alias("max_depth")
    )
    return triple_counts_df.join(blank_node_stats_df, resource_keys, "left").fillna(0)


def approx_frequent_objects(
    spark: SparkSession, data_dir: str, share: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Find the IRIs referenced by at least ``share`` of all links, with counts within ``error`` * total links."""
    links_df = _load_graphs(spark, data_dir).where("object_kind = 'iri'")
    return frequent_values(links_df, "object", share, error).toDF(
        "object", "count_estimate", "link_total"
    )
