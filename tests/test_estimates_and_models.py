"""Tests for jobs with approximate results: error bounds and accuracy on held-out data."""

import math
import os
from bisect import bisect_left, bisect_right
from collections import Counter
from random import Random

import pytest
from seismart.plans import graphs, reports, sql
from seismart.sources.parquet import read_table
from seismart.warehouse.sketches import estimate_counts_in_range
from tests.support import to_sorted_rows, run_sql


@pytest.fixture(params=["awkward", "empty", "sf0.1"])
def data_dir(request):
    if request.param.startswith("sf"):
        return os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return request.getfixturevalue(f"{request.param}_dir")


def query_facts(data_dir, query):
    return run_sql(data_dir, sql.render_query(f"-- uses: facts\n{query}"))


def assert_close_counts(estimated, exact):
    assert estimated[:-2] == exact[:-2]
    assert estimated[-2:] == pytest.approx(exact[-2:], rel=0.05, abs=2)


def test_approx_distinct_counts_are_within_error_bounds(spark, tmp_path, data_dir):
    counts_sql = "count(*), count(DISTINCT filename), count(DISTINCT [network, station]) FROM facts"
    month_sql = "year(start_date), month(start_date)"
    exact = query_facts(
        data_dir,
        f"SELECT {month_sql}, {counts_sql} GROUP BY ROLLUP ({month_sql}) HAVING count(*) > 0",
    )
    estimates_df = reports.approx_distinct_rollup(spark, data_dir, str(tmp_path)).drop(
        "level_name"
    )
    for row_pair in zip(
        to_sorted_rows(estimates_df), to_sorted_rows(exact), strict=True
    ):
        assert_close_counts(*row_pair)

    range_estimates_df = estimate_counts_in_range(
        read_table(spark, str(tmp_path), "monthly_sketches"), (2023, 12), (2024, 2)
    )
    exact = query_facts(
        data_dir,
        f"SELECT {counts_sql} WHERE start_date BETWEEN '2023-12-01' AND '2024-02-29'",
    )
    assert_close_counts(*to_sorted_rows(range_estimates_df), *to_sorted_rows(exact))


def test_approx_size_quantiles_are_within_error_bounds(spark, data_dir):
    query = "SELECT network, list(npts * 32 ORDER BY npts) FROM facts WHERE npts IS NOT NULL GROUP BY network"
    sizes_by_network = dict(to_sorted_rows(query_facts(data_dir, query)))
    for network, count, min_size, *quantiles, max_size in to_sorted_rows(
        reports.approx_size_quantiles(spark, data_dir)
    ):
        sizes = sizes_by_network.pop(network)
        assert (count, min_size, max_size) == (len(sizes), sizes[0], sizes[-1])
        for probability, size in zip((0.5, 0.9, 0.99), quantiles):
            assert size in sizes
            assert bisect_left(sizes, size) <= (probability + 0.005) * count
            assert bisect_right(sizes, size) >= (probability - 0.005) * count
    assert not sizes_by_network


def test_approx_frequent_objects_are_within_error_bounds(spark, data_dir):
    exact_counts = Counter(
        run_sql(data_dir, "SELECT obj FROM graph_triples WHERE obj_kind = 'iri'")[
            0
        ].to_pylist()
    )
    results = to_sorted_rows(graphs.approx_frequent_objects(spark, data_dir))
    total = exact_counts.total()
    assert {iri for iri, count in exact_counts.items() if count >= 0.002 * total} <= {
        iri for iri, *_ in results
    }
    for iri, estimate, link_total in results:
        assert link_total == total
        assert exact_counts[iri] >= 0.001 * total >= abs(estimate - exact_counts[iri])
