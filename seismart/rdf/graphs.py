"""Compare, profile and validate named graphs, represented as triples with an additional ``graph_name`` column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismart.functions.iri import XSD, is_type_predicate
from seismart.functions.lexical import XSD_CHECKS
from seismart.functions.terms import BLANK_PREFIX
from seismart.operators.joins import skew_join
from seismart.operators.paths import reachable
from seismart.rdf.triples import TRIPLE_COLUMNS


def _has_blank_subject() -> Column:
    return F.col("subject").startswith(BLANK_PREFIX)


def merge_graphs(graphs_df: DataFrame) -> DataFrame:
    """Merge graphs into distinct triples with a ``graph_count``, prefixing blank node labels with their graph name."""

    def qualify_blank_node(column_name: str, is_blank: Column) -> Column:
        label = F.substr(column_name, F.lit(len(BLANK_PREFIX) + 1))
        return F.when(
            is_blank, F.concat(F.lit(BLANK_PREFIX), "graph_name", F.lit("."), label)
        ).otherwise(F.col(column_name))

    has_blank_object = (F.col("object_kind") == "bnode") & F.col("object").startswith(
        BLANK_PREFIX
    )
    qualified_df = graphs_df.withColumns(
        {
            "subject": qualify_blank_node("subject", _has_blank_subject()),
            "object": qualify_blank_node("object", has_blank_object),
        }
    )
    return qualified_df.groupBy(*TRIPLE_COLUMNS).agg(
        F.count_distinct("graph_name").alias("graph_count")
    )


def diff_graphs(graphs_df: DataFrame, old_graph: str, new_graph: str) -> DataFrame:
    """Compute the triples to ``delete`` and ``insert`` to turn ``old_graph`` into ``new_graph``, in one aggregation.

    Blank nodes are local to their graph, so triples that contain one never match across graphs.
    """
    has_blank_node = _has_blank_subject() | (F.col("object_kind") == "bnode")
    is_new = F.col("graph_name") == new_graph
    return (
        graphs_df.where(F.col("graph_name").isin(old_graph, new_graph))
        .groupBy(*TRIPLE_COLUMNS, F.when(has_blank_node, is_new))
        .agg(
            F.bool_and(is_new).alias("only_new"), F.bool_and(~is_new).alias("only_old")
        )
        .where("only_new OR only_old")
        .select(
            F.when(F.col("only_new"), "insert")
            .otherwise("delete")
            .alias("change_kind"),
            *TRIPLE_COLUMNS,
        )
    )


def profile_graphs(graphs_df: DataFrame) -> DataFrame:
    """Compute exact distinct triple, subject, object and literal counts per predicate and per graph (null predicate)."""
    return (
        graphs_df.distinct()
        .groupingSets(
            [["graph_name", "predicate"], ["graph_name"]], "graph_name", "predicate"
        )
        .agg(
            F.count("*").alias("triple_count"),
            F.count_distinct("subject").alias("subject_count"),
            F.count_distinct(
                F.struct("object", "object_kind", "datatype", "lang")
            ).alias("object_count"),
            F.count_if(F.col("object_kind") == "literal").alias("literal_count"),
        )
    )


def find_dangling_links(graphs_df: DataFrame) -> DataFrame:
    """Find link targets that never appear as a subject, checking IRIs in all graphs and blank nodes in their own."""
    links_df = graphs_df.where(
        ~is_type_predicate(F.col("predicate"))
    ).withColumnRenamed("object", "target")
    subjects_df = graphs_df.select("graph_name", F.col("subject").alias("target"))

    def find_unmatched(object_kind: str, join_keys: list[str]) -> DataFrame:
        filtered_df = links_df.where(F.col("object_kind") == object_kind)
        return skew_join(
            filtered_df,
            subjects_df.select(*join_keys).distinct(),
            join_keys,
            "left_anti",
        )

    dangling_df = find_unmatched("iri", ["target"]).unionByName(
        find_unmatched("bnode", ["graph_name", "target"])
    )
    referrer_count = F.count_distinct("subject").alias("referrer_count")
    return dangling_df.groupBy("graph_name", "predicate", "target").agg(referrer_count)


def summarize_literal_validity(graphs_df: DataFrame) -> DataFrame:
    """Count total and invalid typed literals by predicate and datatype, and report the minimum invalid value."""
    is_valid = F.lit(True)
    for datatype, validator in XSD_CHECKS.items():
        is_valid = F.when(
            F.col("datatype").isin(f"xsd:{datatype}", XSD + datatype),
            validator(F.col("object")),
        ).otherwise(is_valid)
    return (
        graphs_df.where("object_kind = 'literal' AND datatype IS NOT NULL")
        .withColumn("invalid", F.when(~is_valid, F.col("object")))
        .groupBy("predicate", "datatype")
        .agg(
            F.count("*").alias("literal_count"),
            F.count("invalid").alias("invalid_count"),
            F.min("invalid").alias("first_invalid"),
        )
    )


def find_reachable_blank_nodes(graphs_df: DataFrame) -> DataFrame:
    """Return (graph_name, resource, node, hops) for each blank node reachable from a resource via blank nodes."""
    edges_df = graphs_df.where("object_kind = 'bnode'").selectExpr(
        "graph_name", "subject AS source", "object AS target"
    )
    reachable_df = reachable(
        edges_df, ~F.col("source").startswith(BLANK_PREFIX), scope=["graph_name"]
    )
    return reachable_df.withColumnsRenamed({"source": "resource", "target": "node"})


def build_bounded_descriptions(
    graphs_df: DataFrame, reachable_df: DataFrame
) -> DataFrame:
    """Return the distinct triples of each ``resource`` and of its blank nodes in ``reachable_df``."""
    triples_df = graphs_df.distinct()
    direct_df = triples_df.where(~_has_blank_subject()).withColumn(
        "resource", F.col("subject")
    )
    blank_nodes_df = reachable_df.where("node <> resource").select(
        "graph_name", "resource", F.col("node").alias("subject")
    )
    nested_df = skew_join(
        triples_df, blank_nodes_df, ["graph_name", "subject"], "inner"
    )
    return direct_df.unionByName(nested_df).select(
        "graph_name", "resource", *TRIPLE_COLUMNS
    )
