"""Apply a W3C R2RML mapping document to CSV files."""

from __future__ import annotations

import logging
import posixpath
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismart.functions.iri import RDF_TYPE, SCHEME, XSD
from seismart.functions.lexical import XSD_CHECKS, natural_datatype
from seismart.rdf.documents import Term, parse_properties, parse_turtle_with_base
from seismart.rdf.mapping import Rule, TermMap, apply_rules
from seismart.runtime import COMPACT_CODEC, materialize_and_aggregate
from seismart.sources import files
from seismart.sources.csv_files import read_csv_tables
from seismart.sources.parquet import write_table
from seismart.sources.rdf_files import TURTLE, rdf_format, write_graph

log = logging.getLogger(__name__)

RR = "http://www.w3.org/ns/r2rml#"

_TERM_KINDS = {RR + "IRI": "iri", RR + "BlankNode": "bnode", RR + "Literal": "literal"}


class MappingDocument:
    """A parsed R2RML document, exposing its ``rules`` and its logical table ``queries`` keyed by name.

    Relative IRIs are appended to the document's base IRI. If there is no base, term maps that can only
    generate relative IRIs are rejected. Named graphs are rejected because neither output format supports them.
    """

    def __init__(self, turtle: str) -> None:
        self._document, self._base = parse_turtle_with_base(turtle)
        if any(
            {RR + "graph", RR + "graphMap"} & set(properties)
            for properties in self._document.values()
        ):
            raise ValueError("named graphs are not supported")
        triples_maps = [
            node for node in self._document if self._all(node, "logicalTable")
        ]
        if not triples_maps:
            raise ValueError("the mapping has no triples map")
        self.queries: dict[str, str] = {}
        self.rules: list[Rule] = [
            rule for node in triples_maps for rule in self._rules(node)
        ]
        for term in (
            term
            for rule in self.rules
            for term in (rule.subject, rule.predicate, rule.object)
        ):
            if term.may_be_relative() and not (
                self._base or term.verbatim or ":" in "".join(term.texts)
            ):
                raise ValueError(
                    f"the IRI {'{}'.join(term.texts)!r} is relative, but the mapping has no @base"
                )

    def _all(self, node: Term, name: str) -> list[Term]:
        return self._document.get(node, {}).get(RR + name, [])

    def _text(self, node: Term, name: str) -> str | None:
        return next((term.text for term in self._all(node, name)), None)

    def _one(self, node: Term, name: str) -> Term:
        if len(terms := self._all(node, name)) != 1:
            raise ValueError(f"expected exactly one rr:{name} but found {len(terms)}")
        return terms[0]

    def _name(self, node: Term, name: str) -> str:
        return self._one(node, name).text.strip('"')

    def _table(self, triples_map: Term) -> str:
        logical_table = self._one(triples_map, "logicalTable")
        query = self._text(logical_table, "sqlQuery")
        if query is None:
            return self._name(logical_table, "tableName")
        names_by_query = {sql: name for name, sql in self.queries.items()}
        name = names_by_query.get(query, f"query {len(names_by_query) + 1}")
        self.queries[name] = query
        return name

    def _term_map(self, node: Term, is_object: bool) -> TermMap:
        if constants := self._all(node, "constant"):
            return _constant_term_map(constants[0])
        term_kwargs = {
            "datatype": self._text(node, "datatype"),
            "lang": self._text(node, "language"),
        }
        is_column = bool(self._all(node, "column"))
        default_kind = (
            "literal"
            if is_object and (is_column or any(term_kwargs.values()))
            else "iri"
        )
        term_kwargs["kind"] = _TERM_KINDS.get(
            self._text(node, "termType"), default_kind
        )
        term_kwargs["base"] = self._base
        if is_column:
            return TermMap.column(self._name(node, "column"), **term_kwargs)
        return TermMap.template(self._one(node, "template").text, **term_kwargs)

    def _term_maps(self, node: Term, position: str) -> list[TermMap]:
        """Return the term maps for a triple position, including those from constant shortcut properties."""
        map_nodes = (
            term
            for term in self._all(node, f"{position}Map")
            if not self._all(term, "parentTriplesMap")
        )
        return [
            *map(_constant_term_map, self._all(node, position)),
            *(self._term_map(map_node, position == "object") for map_node in map_nodes),
        ]

    def _subject(self, triples_map: Term) -> TermMap:
        if len(subjects := self._term_maps(triples_map, "subject")) != 1:
            raise ValueError(f"{triples_map.text} needs exactly one subject map")
        return subjects[0]

    def _objects(self, po_map: Term, table: str) -> Iterator[dict]:
        """Yield the ``Rule`` keyword arguments for each object of a predicate-object map on ``table``."""
        for term_map in self._term_maps(po_map, "object"):
            yield {"object": term_map}
        for node in self._all(po_map, "objectMap"):
            join_conditions = self._all(node, "joinCondition")
            join_keys = tuple(
                (self._name(cond, "child"), self._name(cond, "parent"))
                for cond in join_conditions
            )
            for parent in self._all(node, "parentTriplesMap"):
                is_same_row = (
                    not join_keys and self._table(parent).lower() == table.lower()
                )
                parent_table = None if is_same_row else self._table(parent)
                yield {
                    "object": self._subject(parent),
                    "parent_table": parent_table,
                    "on": join_keys,
                }

    def _rules(self, triples_map: Term) -> Iterator[Rule]:
        table = self._table(triples_map)
        make_rule = partial(Rule, triples_map.text, table, self._subject(triples_map))
        for subject_map in self._all(triples_map, "subjectMap"):
            for rdf_class in self._all(subject_map, "class"):
                yield make_rule(
                    TermMap.constant(RDF_TYPE), _constant_term_map(rdf_class)
                )
        for po_map in self._all(triples_map, "predicateObjectMap"):
            for predicate, rule_kwargs in product(
                self._term_maps(po_map, "predicate"), self._objects(po_map, table)
            ):
                yield make_rule(predicate, **rule_kwargs)


def _constant_term_map(term: Term) -> TermMap:
    return TermMap.constant(
        term.text, kind=term.kind, datatype=term.datatype, lang=term.lang
    )


def _run_query(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a Spark SQL query against the tables without leaving temp views in the session."""
    sql_kwargs = {f"table_{i}": df for i, df in enumerate(tables.values())}
    ctes = ", ".join(
        f"`{name}` AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in zip(tables, sql_kwargs)
    )
    escaped_query = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} SELECT * FROM ({escaped_query}\n)", **sql_kwargs)


def _with_natural_datatype(rule: Rule, tables: Mapping[str, DataFrame]) -> Rule:
    """Infer a column-valued literal's datatype from the schema, unless its term map sets a datatype or language."""
    term = rule.object
    df = tables.get(rule.table.lower())
    if (
        df is None
        or not term.verbatim
        or term.kind != "literal"
        or term.datatype
        or term.lang
    ):
        return rule
    datatype = {
        field.name.lower(): natural_datatype(field.dataType) for field in df.schema
    }.get(term.columns[0])
    return (
        replace(rule, object=replace(term, datatype=XSD + datatype))
        if datatype
        else rule
    )


def map_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], turtle: str
) -> DataFrame:
    """Apply a mapping document to ``tables``, keyed by lowercase name. Triples are not deduplicated."""
    document = MappingDocument(turtle)
    tables = {
        **tables,
        **{
            name: _run_query(spark, query, tables)
            for name, query in document.queries.items()
        },
    }
    return apply_rules(
        spark, tables, [_with_natural_datatype(rule, tables) for rule in document.rules]
    )


def triple_validation_error() -> Column:
    """Return a column with each triple's error code, or null if the triple is valid RDF."""
    subject, obj = F.col("subject"), F.col("object")
    is_absolute = (subject.startswith("_:") | subject.rlike(SCHEME)) & F.col(
        "predicate"
    ).rlike(SCHEME)
    is_absolute &= (F.col("object_kind") != "iri") | obj.rlike(SCHEME)
    well_typed = F.coalesce(
        *(
            F.when(F.col("datatype") == XSD + name, check(obj))
            for name, check in XSD_CHECKS.items()
        )
    )
    return F.when(~is_absolute, "relative_iri").when(~well_typed, "ill_typed_literal")


@dataclass(frozen=True)
class MappingRun:
    """A mapping job, defined by its input CSV files, mapping document, output directory and output format."""

    csv_files: Sequence[str]
    mapping_file: str
    output: str
    format: str = TURTLE

    @classmethod
    def from_configuration(cls, spark: SparkSession, path: str) -> MappingRun:
        """Read ``CSVFiles``, ``mappingFile``, ``outputFile`` and ``format`` from a properties file.

        CSV paths are separated by semicolons or commas. Relative paths resolve against the directory
        of the properties file.
        """
        settings = parse_properties(files.read_text(spark, path))
        if missing := [
            name
            for name in ("CSVFiles", "mappingFile", "outputFile")
            if not settings.get(name.lower())
        ]:
            raise ValueError(f"{path} lacks the settings {missing}")

        def resolve_path(name: str) -> str:
            return (
                name if ":/" in name else posixpath.join(posixpath.dirname(path), name)
            )

        csv_files = [
            resolve_path(name)
            for name in re.split(r"\s*[;,]\s*", settings["csvfiles"])
            if name
        ]
        format = rdf_format(settings.get("format", TURTLE))
        return cls(
            csv_files,
            resolve_path(settings["mappingfile"]),
            resolve_path(settings["outputfile"]),
            format,
        )

    def run(self, spark: SparkSession) -> int:
        """Load each CSV file as a table named after its stem, apply the mapping and write the graph.

        Triples flagged by ``triple_validation_error`` are excluded from the graph and written to its
        ``_reports`` subdirectory. Returns the number of distinct rejected triples.
        """
        graph = map_tables(
            spark,
            read_csv_tables(spark, self.csv_files),
            files.read_text(spark, self.mapping_file),
        )
        graph, error_count = materialize_and_aggregate(
            graph.withColumn("problem", triple_validation_error()),
            F.count("problem"),
            COMPACT_CODEC,
        )
        write_graph(graph.where("problem IS NULL"), self.output, self.format)
        if not error_count:
            return 0
        reports_dir = files.join(self.output, "_reports")
        log.info("left invalid triples out of the graph; see %s", reports_dir)
        return write_table(
            graph.where("problem IS NOT NULL").distinct(), reports_dir, "rejected"
        ).count()
