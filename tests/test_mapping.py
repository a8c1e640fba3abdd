"""Tests for R2RML mappings over CSV files and the CLI command that runs them."""

import pytest

from seismart import cli
from seismart.functions.iri import RDF_TYPE, XSD
from seismart.plans import mappings
from seismart.rdf.documents import Term, parse_turtle
from seismart.rdf.r2rml import map_tables
from seismart.runtime import create_local_dataframe
from seismart.sources.parquet import read_table
from seismart.sources.rdf_files import NTRIPLES, read_graph
from tests.support import to_sorted_rows

PREFIXES = "@prefix rr: <http://www.w3.org/ns/r2rml#> . PREFIX : <urn:x:>\n"
GAUGES_MAPPING = f"""{PREFIXES}
# Each gauge is a feature.
<#Gauges> a rr:TriplesMap ;
    rr:logicalTable [ rr:tableName "GAUGES" ] ;
    rr:subjectMap [ rr:template "urn:gauge:{{NAME}}" ; rr:class :Feature ; ]
    .
"""
EXPECTED_FEATURE_TRIPLES = {
    (f"urn:gauge:{name}", RDF_TYPE, "urn:x:Feature", "iri", None, None)
    for name in ("north", "São%20X")
}


@pytest.fixture
def gauge_folder(tmp_path):
    (tmp_path / "gauges.csv").write_text(
        "Name, Level \nnorth, 1.5\nSão X, 2\nnorth, 3\n, 4", encoding="utf-8"
    )
    (tmp_path / "gauges.ttl").write_text(GAUGES_MAPPING, encoding="utf-8")
    return tmp_path


@pytest.fixture
def tables(spark):
    stations = [("A", "n1", "urn:page/a b"), ("A", "n2", None)]
    files = [("f/1", "A", "n1", 5), ("f2", "A", "n9", None)]
    return {
        "stations": create_local_dataframe(
            spark, stations, "Code string, `S/N.net` string, page string"
        ),
        "files": create_local_dataframe(
            spark, files * 2, "name string, station string, net string, size int"
        ),
    }


def test_config_paths_resolve_relative_to_config_file(spark, gauge_folder):
    config_text = "# a run\nCSVFiles = gauges.csv\r\nmappingFile = ./gauges.ttl\noutputFile = ./out.ttl\nformat = TURTLE\n"
    (gauge_folder / "run.properties").write_text(config_text)
    for _ in range(2):
        assert (
            set(to_sorted_rows(mappings.mapping_document_run(spark, str(gauge_folder))))
            == EXPECTED_FEATURE_TRIPLES
        )
    (gauge_folder / "run.properties").write_text("CSVFiles = gauges.csv")
    with pytest.raises(ValueError, match="mappingFile"):
        mappings.mapping_document_run(spark, str(gauge_folder))


def test_map_command(spark, gauge_folder):
    csv_path, mapping_path, output_path = (
        str(gauge_folder / name) for name in ("gauges.csv", "gauges.ttl", "graph")
    )
    assert (
        cli.main(
            [
                "map",
                csv_path,
                "--mapping",
                mapping_path,
                "--output",
                output_path,
                "--format",
                "N-Triples",
            ]
        )
        == 0
    )
    assert (
        set(to_sorted_rows(read_graph(spark, output_path, NTRIPLES)))
        == EXPECTED_FEATURE_TRIPLES
    )


def test_term_maps_and_joins(spark, tables):
    document = rf"""{PREFIXES}
    :Stations rr:logicalTable [ rr:tableName "\"Stations\"" ] ;
        rr:subjectMap [ rr:template "urn:s:{{S/N.net}}/{{\"code\"}}" ] ;
        rr:predicateObjectMap [ rr:predicate :page, :home ; rr:objectMap [ rr:column "page" ; rr:termType rr:IRI ] ] .
    :Files rr:logicalTable [ rr:tableName "files" ] ;
        rr:subjectMap [ rr:template "urn:f:{{name}}" ] ;
        rr:predicateObjectMap
            [ rr:predicate :size ; rr:objectMap [ rr:column "size" ] ],
            [ rr:predicate :note ; rr:objectMap [ rr:template "\\{{{{name}}\\}} {{size}}" ; rr:language "en" ] ],
            [ rr:predicateMap [ rr:template "urn:p:{{size}}" ] ; rr:object "fixed"@pt ],
            [ rr:predicate :at ; rr:objectMap [ rr:parentTriplesMap :Stations ;
                rr:joinCondition [ rr:child "station" ; rr:parent "code" ],
                    [ rr:child "net" ; rr:parent "S/N.net" ] ] ] .
    """
    assert set(to_sorted_rows(map_tables(spark, tables, document))) == {
        ("urn:s:n1/A", "urn:x:page", "urn:page/a b", "iri", None, None),
        ("urn:s:n1/A", "urn:x:home", "urn:page/a b", "iri", None, None),
        ("urn:f:f%2F1", "urn:x:size", "5", "literal", XSD + "integer", None),
        ("urn:f:f%2F1", "urn:x:note", "{f/1} 5", "literal", None, "en"),
        ("urn:f:f%2F1", "urn:p:5", "fixed", "literal", None, "pt"),
        ("urn:f:f%2F1", "urn:x:at", "urn:s:n1/A", "iri", None, None),
    }


def test_query_as_logical_table_and_blank_nodes(spark, tables):
    document = f'''{PREFIXES}
    :Counts rr:sqlQuery """SELECT code, count(*) AS n FROM STATIONS WHERE code RLIKE '^.{{1}}$' GROUP BY code;""" .
    :Tally rr:logicalTable :Counts ; rr:subjectMap [ rr:column "code" ; rr:termType rr:BlankNode ] ;
        rr:predicateObjectMap [ rr:predicate :n ; rr:objectMap [ rr:column "n" ; rr:datatype :count ] ] .
    :All rr:logicalTable :Counts ; rr:subject :all ;
        rr:predicateObjectMap [ rr:predicate :tally ; rr:objectMap [ rr:parentTriplesMap :Tally ] ] .
    '''
    count_triple, link_triple = to_sorted_rows(map_tables(spark, tables, document))
    assert count_triple[1:] == ("urn:x:n", "2", "literal", "urn:x:count", None)
    assert link_triple == (
        "urn:x:all",
        "urn:x:tally",
        count_triple[0],
        "bnode",
        None,
        None,
    )
    assert count_triple[0].startswith("_:")


def test_typed_columns_become_typed_literals(spark, tables):
    cases = {
        "size / 2": ("2.5", "double"),
        "double('-inf')": ("-INF", "double"),
        "1.50": ("1.50", "decimal"),
        "size > 0": ("true", "boolean"),
        "DATE '2025-09-01'": ("2025-09-01", "date"),
        "TIMESTAMP '2025-09-01 00:00:00-03:00'": (
            "2025-09-01T03:00:00.000000Z",
            "dateTime",
        ),
    }
    document = PREFIXES + "".join(
        f"""[] rr:logicalTable [ rr:sqlQuery "SELECT {expr} AS v FROM files" ] ; rr:subject :s ;
            rr:predicateObjectMap [ rr:predicate :p ; rr:objectMap [ rr:column "v" ] ] . """
        for expr in cases
    )
    literals_df = map_tables(spark, tables, document).select("object", "datatype")
    assert set(to_sorted_rows(literals_df)) == {
        (text, XSD + datatype) for text, datatype in cases.values()
    }


@pytest.mark.parametrize("base", ["", "@base <http://b.example/> ."])
def test_rejects_unresolved_relative_iris_and_ill_typed_literals(spark, tmp_path, base):
    (tmp_path / "t.csv").write_text("page,level\nurn:a,1.5\nurn:b,high\nsite/c,2\n")
    (tmp_path / "t.ttl").write_text(
        f"""{base} {PREFIXES}
        :T rr:logicalTable [ rr:tableName "t" ] ; rr:subjectMap [ rr:column "page" ] ; rr:predicateObjectMap
            [ rr:predicate :level ; rr:objectMap [ rr:column "level" ; rr:datatype <{XSD}decimal> ] ] ."""
    )
    (tmp_path / "good.properties").write_text(
        "CSVFiles = t.csv\nmappingFile = t.ttl\noutputFile = out\nformat = nt"
    )
    (tmp_path / "bad.properties").write_text(
        "CSVFiles = t.csv\nmappingFile = none.ttl\noutputFile = other"
    )
    failed_run, successful_run = to_sorted_rows(
        mappings.mapping_folder_run(spark, str(tmp_path))
    )
    assert "none.ttl" in failed_run[-1] and successful_run == (
        "good.properties",
        *((2, 1) if base else (1, 2)),
        None,
    )
    written_subjects = {
        row[0]
        for row in to_sorted_rows(read_graph(spark, str(tmp_path / "out"), NTRIPLES))
    }
    rejected = dict(
        to_sorted_rows(
            read_table(spark, f"{tmp_path}/out/_reports", "rejected").select(
                "subject", "problem"
            )
        )
    )
    assert written_subjects == (
        {"urn:a", "http://b.example/site/c"} if base else {"urn:a"}
    )
    assert rejected == {"urn:b": "ill_typed_literal"} | (
        {} if base else {"site/c": "relative_iri"}
    )


@pytest.mark.parametrize(
    ("document", "complaint"),
    [
        (":a :b :c .", "no triples map"),
        (':m rr:logicalTable [ rr:tableName "files" ] .', "subject map"),
        (
            ':m rr:logicalTable [ rr:tableName "other" ] ; rr:subjectMap [ rr:column "a" ; rr:class :C ] .',
            "unknown table",
        ),
        (
            ':m rr:logicalTable [ rr:tableName "files" ] ; rr:subjectMap [ rr:column "a" ; rr:class :C ] .',
            "unknown column",
        ),
        (
            ':m rr:logicalTable [ rr:tableName "files" ] ; rr:subjectMap [ rr:column "a" ; rr:graph :g ] .',
            "named graphs",
        ),
        (
            """:p rr:logicalTable [ rr:tableName "stations" ] ; rr:subject :s .
            :m rr:logicalTable [ rr:tableName "files" ] ; rr:subject :f ;
                rr:predicateObjectMap [ rr:predicate :at ; rr:objectMap [ rr:parentTriplesMap :p ] ] .""",
            "no join columns",
        ),
        (
            ':m rr:logicalTable [ rr:tableName "files" ] ; rr:subjectMap [ rr:template "f/{name}" ; rr:class :C ] .',
            "no @base",
        ),
        (":a ex:b :c .", "line 2: undeclared prefix"),
        (":a :b :c :d .", "expected ';'"),
        (":a :b ( :c ) .", "unexpected"),
        (":a :b [ :c :d", "ends in the middle"),
    ],
)
def test_rejects_invalid_document(spark, tables, document, complaint):
    with pytest.raises(ValueError, match=complaint):
        map_tables(spark, tables, PREFIXES + document)


def test_turtle_literals_and_base():
    document = parse_turtle(
        r"""@base <http://a.example/b/> . <c> <#p> 'x\té # y', 7, -.5, 1e3, true, '''a'b'''."""
    )
    assert document == {
        Term("http://a.example/b/c"): {
            "http://a.example/b/#p": [
                Term("x\té # y", "literal"),
                Term("7", "literal", XSD + "integer"),
                Term("-.5", "literal", XSD + "decimal"),
                Term("1e3", "literal", XSD + "double"),
                Term("true", "literal", XSD + "boolean"),
                Term("a'b", "literal"),
            ]
        }
    }


def test_reports_rejected_rules(spark, tmp_path, awkward_dir):
    mappings.mapping_to_rdf(spark, awkward_dir, str(tmp_path))
    assert dict(to_sorted_rows(read_table(spark, str(tmp_path), "rejected_rules"))) == {
        "5": "unknown column weather_sites.elevation",
        "7": "column recordings.sampling_rate is neither text nor integer",
        "8": "column harvests.collected_at is neither text nor integer",
        "9": "unknown table status_updates",
        "14": "no join columns",
        "15": "unknown table terms",
    }
