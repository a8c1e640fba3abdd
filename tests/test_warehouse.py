"""Tests for building the stored warehouse from CSV, querying it, and publishing it."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F
from seismart.operators.audits import find_foreign_key_violations
from seismart.plans import cube, sql
from seismart.plans.catalog import JOBS
from seismart.sources.parquet import read_table, write_table
from seismart.warehouse import schema
from seismart.warehouse.build import Warehouse
from seismart.warehouse.cube import ATTRIBUTES
from tests.support import (
    assert_tables_equal,
    to_sorted_rows,
    run_sql,
    settings,
    run_reference_sql,
    write_inputs,
)

# Both CSVs are synthetic test data. Like real exports, they have no ID columns.
STATION_SHEET_CSV = """\
Estação,Sigla da rede,Nome da Rede,Lat,Long,Alt,Localidade,Estado,Sensor,Tipo BB SP,S/N Sensor,DAS,S/N DAS,\
Data Início Greg,Data Fim Greg,Ativa
AAA,N1,Rede Um,"-5,5","-35,25",???,"Centro, Natal",RN,T40,BB,007,D1,01,20240101,20240115,Não
AAA,N1,Rede Um,"-5,50","-35,25",???,"Centro, Natal",RN,VB,SP,008,D1,01,20240115,,Sim
"""
WAVEFORM_LISTING_CSV = """\
network,station,starttime,endtime,sampling_rate,delta,npts,calib,filename
N1,AAA,2024-01-14 22:00:00-03:00,2024-01-15 02:00:00.5+00:00,100.0,0.01,67108864,1.0,both periods
N1,AAA,2024-06-01 00:00:00+00:00,2024-06-01 00:00:01+00:00,100.0,0.01,{npts},1.0,open period
N2,AAA,2024-06-01 00:00:00+00:00,{end},100.0,0.01,101,1.0,other network
"""


def create_raw_folder(folder, npts="101", end="2024-06-02 00:00:00+00:00"):
    folder.mkdir()
    (folder / "data_provider.csv").write_text(STATION_SHEET_CSV, encoding="utf-8")
    (folder / "metadatalake.csv").write_text(
        WAVEFORM_LISTING_CSV.format(npts=npts, end=end), encoding="utf-8"
    )
    return str(folder)


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory, awkward_dir):
    return Warehouse.build(
        spark, awkward_dir, str(tmp_path_factory.mktemp("warehouse")), data_objects=True
    )


def test_every_foreign_key_exists_in_its_dimension(warehouse):
    dimensions = {
        table.key: warehouse.read(table) for table in (*ATTRIBUTES, schema.DATA_OBJECT)
    }
    assert (
        find_foreign_key_violations(warehouse.read(schema.FACT), dimensions)
        .where("problem = 'missing'")
        .isEmpty()
    )


def test_dice_prunes_year_partitions_and_aggregates_before_joining(
    spark, warehouse, capsys
):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        cube.cube_dice(spark, warehouse.folder).explain()
        plan_above_scan, scan_plan = capsys.readouterr().out.split(
            "fact_Medicao.parquet"
        )
        assert re.search(r"PartitionFilters: \[[^]]*ano#\d+ = 2024", scan_plan)
        assert plan_above_scan.rindex("Join") < plan_above_scan.rindex("partial_sum")
        cube.rollup_time(spark, warehouse.folder).explain()
        assert "Join" not in capsys.readouterr().out


def test_audits_on_stored_tables_match_reference_sql(
    spark, tmp_path, warehouse, awkward_tables
):
    unrevised_dir = write_inputs(
        tmp_path, **{**awkward_tables, "registry_revisions": []}
    )
    for name in ("dimension_null_report", "audit_many_to_one"):
        assert_tables_equal(
            JOBS[name](spark, warehouse.folder), run_reference_sql(unrevised_dir, name)
        )


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if job.__module__ == cube.__name__]
)
def test_cube_query_on_stored_tables_matches_reference_sql(
    spark, warehouse, awkward_dir, name
):
    assert_tables_equal(
        JOBS[name](spark, warehouse.folder), run_reference_sql(awkward_dir, name)
    )


@pytest.mark.parametrize(
    ("role", "moment"), [("end", "end_ts"), ("collection", "tempo_coleta")]
)
def test_rollups_support_role_playing_dimensions(
    spark, warehouse, awkward_dir, role, moment
):
    for job, level, column in (
        (cube.rollup_date, "year", "ano"),
        (cube.rollup_time, "hour", "hora"),
    ):
        query = f"SELECT {level}({moment})::INT AS {column}, count(*) AS fact_count FROM numbered_facts GROUP BY ALL"
        expected = run_sql(
            awkward_dir, sql.render_query(f"-- uses: numbered_facts\n{query}")
        )
        for folder in (awkward_dir, warehouse.folder):
            cells_df = job(spark, folder, role=role).where(F.col("level_name") == level)
            assert_tables_equal(cells_df.select(column, "fact_count"), expected)


def test_dice_accepts_custom_levels_and_filter(spark, warehouse, awkward_dir):
    for folder in (awkward_dir, warehouse.folder):
        cells_df = cube.cube_dice(
            spark,
            folder,
            ["status"],
            {"tipo_licenca": lambda name: name == "MIT License"},
        )
        assert to_sorted_rows(cells_df.select("status", "fact_count")) == [
            ("apagado", 10),
            ("ativo", 40),
        ]
