"""Tests for running jobs from the command line."""

import pytest

from seismart import cli
from seismart.plans.catalog import JOBS
from seismart.sources.parquet import read_table


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
