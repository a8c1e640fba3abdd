"""Check every job that has reference SQL against that query, on edge-case, sample and empty tables."""

import pyarrow.parquet as pq
import pytest

from seismart.plans import sql
from seismart.plans.catalog import JOBS
from tests.support import assert_matches_sql, write_inputs


@pytest.mark.parametrize("name", [name for name in JOBS if sql.has_query(name)])
def test_job_matches_reference_sql(
    spark, tmp_path, awkward_dir, sample_dir, empty_dir, name
):
    if name.startswith("metadata_"):
        metadata_table = pq.read_table(f"{sample_dir}/metadata_files.parquet")
        sample_dir = write_inputs(tmp_path, metadata_files=metadata_table.to_pylist())
    assert_matches_sql(
        spark, JOBS[name], sql.statement(name), [awkward_dir, sample_dir, empty_dir]
    )
