"""Tests that stored tables reach the same state regardless of input batching, replays or interruptions."""

import gzip

import pytest

from seismart.plans import sql
from seismart.sources.parquet import read_table
from seismart.warehouse import schema
from seismart.warehouse.sources import SourceData
from seismart.warehouse.summary import MonthlySummary
from tests.support import (
    OPEN_PERIOD,
    split_batches_with_replay,
    make_recording,
    write_inputs,
)


def write_batch_inputs(tmp_path, static_tables=None, **tables):
    batches = zip(*(split_batches_with_replay(rows) for rows in tables.values()))
    return [
        write_inputs(
            tmp_path / f"batch{batch_idx}",
            **(static_tables or {}),
            **dict(zip(tables, batch)),
        )
        for batch_idx, batch in enumerate(batches)
    ]


def test_retracting_large_value_preserves_precision_of_small_mean(spark, tmp_path):
    summary = MonthlySummary(spark, str(tmp_path / "out"))
    first_batch = [
        make_recording(1, filename="a", calib=1e300, npts=5),
        make_recording(2, filename="b", calib=3e-9),
    ]
    for batch_idx, rows in enumerate(
        (first_batch, [make_recording(3, filename="a", calib=1e-9)])
    ):
        source = SourceData(
            spark,
            write_inputs(
                tmp_path / str(batch_idx),
                recordings=rows,
                station_registry=[OPEN_PERIOD],
            ),
        )
        summary.refresh(source.recordings, source.periods)
    result = summary.read().first()
    assert (result.fact_count, result.points_sum, result.calib_avg) == (
        2,
        None,
        pytest.approx(2e-9, rel=1e-12, abs=0),
    )


def make_listing(*filenames, station="AAA"):
    """Build a synthetic CSV listing of recordings without record IDs."""
    header = (
        "filename,network,station,starttime,endtime,sampling_rate,delta,npts,calib\n"
    )
    return header + "".join(
        f"{filename},N1,{station},2024-01-01 00:00:00+00:00,,1,1,10,1\n"
        for filename in filenames
    )
