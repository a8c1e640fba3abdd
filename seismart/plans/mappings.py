"""Jobs that map tabular data to RDF."""

from __future__ import annotations

import posixpath
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismart.functions.iri import XSD, encode_iri_component
from seismart.functions.lexical import canonical_decimal
from seismart.rdf.mapping import (
    MAX_RULES,
    PREFIXES,
    Rule,
    apply_rules,
    get_rule_error,
    rules_from_table,
)
from seismart.rdf.r2rml import MappingRun, map_tables
from seismart.rdf.triples import generate_triples, literal
from seismart.runtime import (
    run_concurrently,
    create_local_dataframe,
    materialize,
    create_scratch_dir,
    repartition_by_size,
)
from seismart.sources import files, inputs
from seismart.sources.csv_files import read_csv_tables
from seismart.sources.parquet import read_table, write_table
from seismart.sources.rdf_files import NTRIPLES, TURTLE, read_graph, write_graph

MAPPED_TABLES = (
    inputs.WEATHER_SITES,
    inputs.STATION_REGISTRY,
    inputs.RECORDINGS,
    inputs.HARVESTS,
    inputs.LICENCES,
)

SITES_NAMESPACE = "http://example.org/weather/"
WGS84_NAMESPACE = "http://www.w3.org/2003/01/geo/wgs84_pos#"
SITE_R2RML_MAPPING = f"""
@prefix rr: <http://www.w3.org/ns/r2rml#> .
<#Sites> rr:logicalTable [ rr:tableName "WEATHER_SITES" ] ;
    rr:subjectMap [ rr:template "{SITES_NAMESPACE}{{SITE_NAME}}" ; rr:class <http://www.opengis.net/ont/geosparql#Feature> ] .
"""


def csv_to_turtle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mapping: str = SITE_R2RML_MAPPING,
) -> DataFrame:
    """Map each weather site to a geographic feature, write the graph as Turtle, and return the written triples."""
    table_name = inputs.WEATHER_SITES.name
    csv_path = files.join(data_dir, f"{table_name}.csv")
    if files.exists(spark, csv_path):
        tables = read_csv_tables(spark, [csv_path])
    else:
        tables = {table_name: read_table(spark, data_dir, table_name)}
    output_path = files.join(out_dir or create_scratch_dir(spark), "sites")
    write_graph(map_tables(spark, tables, mapping), output_path, TURTLE)
    return read_graph(spark, output_path, TURTLE).select(
        "subject", "predicate", "object"
    )


def mapping_document_run(
    spark: SparkSession, data_dir: str, configuration: str = "run.properties"
) -> DataFrame:
    """Apply an R2RML mapping to CSV files as specified by a config in ``data_dir``, and return the written graph."""
    mapping_run = MappingRun.from_configuration(
        spark, files.join(data_dir, configuration)
    )
    mapping_run.run(spark)
    return read_graph(spark, mapping_run.output, mapping_run.format)


def mapping_folder_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each ``.properties`` config in ``data_dir``, and report its triple and rejection counts or its error."""

    def run_config(config_name: str) -> tuple[str, int | None, int | None, str | None]:
        try:
            mapping_run = MappingRun.from_configuration(
                spark, files.join(data_dir, config_name)
            )
            rejected_count = mapping_run.run(spark)
        except (ValueError, FileNotFoundError, AnalysisException) as error:
            return config_name, None, None, str(error)
        return (
            config_name,
            read_graph(spark, mapping_run.output, mapping_run.format).count(),
            rejected_count,
            None,
        )

    config_names = [
        posixpath.basename(path)
        for path in files.matching(spark, data_dir, "*.properties")
    ]
    results = run_concurrently(
        spark, [partial(run_config, config_name) for config_name in config_names]
    )
    return create_local_dataframe(
        spark,
        results,
        "configuration string, triples bigint, rejected bigint, refusal string",
    )


def literal_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate triples for each site's agency (tagged as Portuguese), reading and coordinates (canonical decimals)."""
    sites_df = inputs.WEATHER_SITES.read(spark, data_dir).where("site_name <> ''")
    subject, ex = F.col("subject"), PREFIXES["ex"]
    decimal_predicates = {
        "weather_data": ex + "reading",
        "lat": WGS84_NAMESPACE + "lat",
        "lon": WGS84_NAMESPACE + "long",
    }
    patterns = [
        literal(
            subject, ex + "agency", F.nullif(F.trim("agency"), F.lit("")), lang="pt"
        )
    ]
    for column_name, predicate in decimal_predicates.items():
        patterns.append(
            literal(
                subject,
                predicate,
                canonical_decimal(F.trim(column_name)),
                XSD + "decimal",
            )
        )
    with_subject_df = sites_df.withColumn(
        "subject",
        F.concat(F.lit(SITES_NAMESPACE), encode_iri_component(F.col("site_name"))),
    )
    return generate_triples(with_subject_df, patterns).drop("object_kind").distinct()


def _load_rules_and_tables(
    spark: SparkSession, data_dir: str, max_rules: int
) -> tuple[list[Rule], dict[str, DataFrame]]:
    """Load the mapping rules from ``data_dir``, along with the ``MAPPED_TABLES`` they reference."""
    rules = rules_from_table(
        inputs.MAPPING_RULES.read(spark, data_dir), max_rules=max_rules
    )
    referenced_tables = {table_name for rule in rules for table_name, _ in rule.uses()}
    return rules, {
        table.name: table.read(spark, data_dir)
        for table in MAPPED_TABLES
        if table.name in referenced_tables
    }


def mapping_to_rdf(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    format: str = NTRIPLES,
    max_rules: int = MAX_RULES,
) -> DataFrame:
    """Apply the single-table mapping rules and write one graph. Invalid rules are written to ``rejected_rules``."""
    rules, tables = _load_rules_and_tables(spark, data_dir, max_rules)
    out_dir = out_dir or create_scratch_dir(spark)
    rule_errors = {
        rule.name: error for rule in rules if (error := get_rule_error(rule, tables))
    }
    write_table(
        create_local_dataframe(
            spark, rule_errors.items(), "rule string, problem string"
        ),
        out_dir,
        "rejected_rules",
    )
    valid_rules = [
        rule
        for rule in rules
        if rule.parent_table is None and rule.name not in rule_errors
    ]
    triples_df = materialize(apply_rules(spark, tables, valid_rules).distinct())
    write_graph(triples_df, files.join(out_dir, "mapped"), format)
    return triples_df


def mapping_join_triples(
    spark: SparkSession, data_dir: str, max_rules: int = MAX_RULES
) -> DataFrame:
    """Apply the mapping rules that have a join condition to link resources across tables."""
    rules, tables = _load_rules_and_tables(spark, data_dir, max_rules)
    valid_rules = [
        rule
        for rule in rules
        if rule.parent_table is not None and not get_rule_error(rule, tables)
    ]
    triples_df = apply_rules(spark, tables, valid_rules).select(
        "subject", "predicate", "object"
    )
    return repartition_by_size(triples_df, triples_df.columns).distinct()
