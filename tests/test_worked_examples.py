"""Test jobs on small synthetic inputs against hand-computed results and output files."""

from collections import Counter
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from seismart.plans import audits, graphs, mappings
from seismart.plans.catalog import JOBS
from seismart.rdf.documents import parse_turtle
from seismart.sources.parquet import read_table
from seismart.sources.rdf_files import read_graph
from tests.support import (
    OPEN_PERIOD,
    assert_tables_equal,
    notice,
    make_recording,
    to_sorted_rows,
    write_inputs,
)


def make_period_row(registry_id, first, last, **overrides):
    validity_fields = {
        "data_inicio_greg": first,
        "data_fim_greg": last,
        "ativa": "Não" if last else "Sim",
    }
    return {**OPEN_PERIOD, "registry_id": registry_id, **validity_fields, **overrides}


def make_triple_row(graph, subject, obj, obj_kind="iri"):
    return {
        "graph_name": graph,
        "subj": subject,
        "pred": "urn:p",
        "obj": obj,
        "obj_kind": obj_kind,
    }


def read_triples(folder: Path) -> list[tuple[str, str, str]]:
    """Return sorted triples from a folder's part files, using a parser independent of the writer."""
    return sorted(
        (subject.text, predicate, term.text)
        for file in folder.rglob("part-*")
        for subject, properties in parse_turtle(file.read_bytes().decode()).items()
        for predicate, terms in properties.items()
        for term in terms
    )


def test_coverage_gaps(spark, tmp_path):
    periods = [
        make_period_row(1, 20240201, 20240229),
        make_period_row(2, 20240501, 20240531),
    ]
    periods += [make_period_row(3, 20240301, 20240101, estacao="REV")]
    recordings = [
        make_recording(month, month, npts=month) for month in (1, 2, 3, 3, 4, 6)
    ]
    recordings += [
        make_recording(7, 2, station="REV"),
        make_recording(8, 2, station="NEW"),
    ]
    gaps_df = audits.registry_coverage_gaps(
        spark, write_inputs(tmp_path, recordings=recordings, station_registry=periods)
    )
    assert Counter(to_sorted_rows(gaps_df)) == Counter(
        [
            ("N1", "AAA", None, date(2024, 1, 31), 1, 1, 1),
            ("N1", "AAA", date(2024, 3, 1), date(2024, 4, 30), 2, 2, 7),
            ("N1", "AAA", date(2024, 6, 1), None, 1, 1, 6),
            ("N1", "REV", None, None, 1, 1, 0),
        ]
    )


def test_coverage_gaps_account_for_every_recording_without_a_valid_period(
    spark, sample_dir
):
    lost_record_count = (
        audits.registry_coverage_gaps(spark, sample_dir)
        .groupBy()
        .sum("lost_records")
        .first()[0]
    )
    assert (
        lost_record_count
        == audits.unmatched_recordings(spark, sample_dir)
        .where("reason = 'no_valid_period'")
        .count()
    )


def test_instrument_double_bookings(spark, tmp_path):
    known_sensor = {"sensor": "T40", "sn_sensor": "7"}
    unknown_sensor = {"sensor": "T40", "sn_sensor": "???"}
    periods = [
        make_period_row(1, 20240101, 20240131, **known_sensor),
        make_period_row(2, 20240110, None, **known_sensor),
    ]
    periods += [
        make_period_row(3, 20240120, 20240125, estacao="BBB", **known_sensor),
        make_period_row(4, 20240301, None, estacao="CCC", **known_sensor),
    ]
    periods += [
        make_period_row(5, 20240101, None, **unknown_sensor),
        make_period_row(6, 20240101, None, estacao="BBB", **unknown_sensor),
    ]
    assert to_sorted_rows(
        audits.instrument_double_bookings(
            spark, write_inputs(tmp_path, station_registry=periods)
        )
    ) == [
        ("T40", "7", date(2024, 1, 20), date(2024, 1, 25), 2),
        ("T40", "7", date(2024, 3, 1), None, 2),
    ]


def test_listed_while_deleted(spark, tmp_path):
    days = (9, 10, 19, 20)
    folder = write_inputs(
        tmp_path,
        recordings=[make_recording(day, filename="f", harvest_id=day) for day in days]
        + [make_recording(1, harvest_id=10)],
        harvests=[
            {"harvest_id": day, "collected_at": datetime(2024, 7, day, tzinfo=UTC)}
            for day in days
        ],
        status_updates=[
            notice(1, "f", "ativo", "2024-07-20"),
            notice(2, "f", "apagado", "2024-07-10"),
        ],
    )
    violations_df = audits.listed_while_deleted(spark, folder).select(
        "record_id", "deleted_on", "restored_on"
    )
    assert to_sorted_rows(violations_df) == [
        (day, date(2024, 7, 10), date(2024, 7, 20)) for day in (10, 19)
    ]


def test_audit_reports_missing_and_contradictory_measures(spark, tmp_path):
    valid_measures = {"npts": 1, "delta": 1.0, "sampling_rate": 1.0, "calib": 1.0}
    rows = [
        make_recording(1, filename="fine", **valid_measures),
        make_recording(2, filename="fine", **valid_measures),
    ]
    rows += [make_recording(3, filename="two", **valid_measures)]
    rows += [
        make_recording(
            4, filename="two", **valid_measures | {"delta": 2.0, "npts": None}
        )
    ]
    rows += [
        make_recording(5, filename="none", **valid_measures | {"calib": float("nan")})
    ]
    folder = write_inputs(tmp_path, recordings=rows, station_registry=[OPEN_PERIOD])
    violations_df = audits.audit_observation_measures(spark, folder)
    assert to_sorted_rows(violations_df.drop("observation")) == [
        ("calibration", "missing"),
        ("delta", "contradictory"),
    ]


def test_graph_union_and_delta_write_expected_triples(spark, tmp_path):
    releases = ("release_1", "release_2")
    triples = [
        make_triple_row(graph, "urn:s", obj)
        for graph in releases
        for obj in ("urn:o", f"urn:{graph}")
    ]
    triples += [
        make_triple_row(graph, "_:b", "note", "literal")
        for graph in ("annotations", "gazetteer")
    ]
    folder = write_inputs(tmp_path / "in", graph_triples=triples * 2)
    graphs.graph_union(spark, folder, str(tmp_path / "union"))
    first_bnode_triple, second_bnode_triple, *iri_triples = read_triples(
        tmp_path / "union"
    )
    assert first_bnode_triple[0] != second_bnode_triple[0] and first_bnode_triple[
        1:
    ] == second_bnode_triple[1:] == ("urn:p", "note")
    assert [obj for _, _, obj in iri_triples] == [
        "urn:o",
        "urn:release_1",
        "urn:release_2",
    ]

    graphs.graph_delta(spark, folder, str(tmp_path / "delta"))
    output_dirs = {file.parent for file in (tmp_path / "delta").rglob("part-*")}
    assert {
        "delete" in output_dir.name: read_triples(output_dir)
        for output_dir in output_dirs
    } == {
        True: [("urn:s", "urn:p", "urn:release_1")],
        False: [("urn:s", "urn:p", "urn:release_2")],
    }


def test_stored_descriptions_include_nested_blank_node_triples(spark, tmp_path):
    triples = [
        make_triple_row("g", "urn:s", "_:a", "bnode"),
        make_triple_row("g", "_:a", "urn:o"),
        make_triple_row("g", "_:stray", "urn:x"),
    ]
    graphs.resource_descriptions(
        spark, write_inputs(tmp_path / "in", graph_triples=triples), str(tmp_path)
    )
    descriptions_df = read_table(spark, str(tmp_path), "descriptions").select(
        "resource", "subject", "object"
    )
    assert to_sorted_rows(descriptions_df) == [
        ("urn:s", "_:a", "urn:o"),
        ("urn:s", "urn:s", "_:a"),
    ]


def test_mapped_graph_is_written_in_requested_format(spark, tmp_path, sample_dir):
    mapped_df = mappings.mapping_to_rdf(spark, sample_dir, str(tmp_path), "turtle")
    assert_tables_equal(
        read_graph(spark, str(tmp_path / "mapped"), "turtle"), mapped_df
    )
