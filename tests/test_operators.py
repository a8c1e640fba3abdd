"""Check generic operators against brute force, with low thresholds so small inputs exercise large-scale code paths."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from seismart.operators import intervals
from seismart.operators.components import connected_components
from seismart.operators.frequent import frequent_values
from seismart.operators.nearest import nearest_sites
from seismart.operators.paths import reachable, transitive_closure
from seismart.operators.positions import RowIndexer
from seismart.operators.star import DimensionJoin, star_join
from seismart.operators.validity import join_valid_periods
from seismart.runtime import create_local_dataframe
from tests.support import to_sorted_rows


def table(spark, rows, schema):
    return create_local_dataframe(spark, rows, schema).repartition(3)


@pytest.mark.parametrize("crowded_periods", [4, 1000])
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_validity_join(spark, how, crowded_periods):
    rng = Random(1)

    def random_date():
        return rng.choice(
            [
                None,
                date(9999, 12, 31),
                *[date(1969, 11, 1) + timedelta(rng.randrange(120))] * 12,
            ]
        )

    def random_key():
        return rng.choice([*["crowded"] * 20, "a", "b", "c", None])

    rows = [(i // 2, random_key(), random_date()) for i in range(200)]
    periods = [(i, random_key(), random_date(), random_date()) for i in range(40)]
    expected = []
    for row_id, row_key, row_date in rows:
        candidates = [
            period
            for period in periods
            if row_key and row_date and period[1] == row_key and all(period[2:])
        ]
        matches = [
            (row_id, period_id)
            for period_id, _, valid_from, valid_to in candidates
            if valid_from <= row_date <= valid_to
        ]
        expected += {
            "inner": matches,
            "left": matches or [(row_id, None)],
            "left_anti": [] if matches else [(row_id,)],
        }[how]

    left_df = table(spark, rows, "row int, key string, day date")
    right_df = table(spark, periods, "period int, key string, first date, last date")
    joined_df = join_valid_periods(
        left_df, right_df, ["key"], "day", "first", "last", how, crowded_periods
    )
    assert Counter(
        to_sorted_rows(joined_df.drop("key", "day", "first", "last"))
    ) == Counter(expected)


@pytest.mark.parametrize(
    ("block_bits", "rows_per_task"), [(14, 10_000), (6, 700), (6, 40)]
)
def test_row_indexer_exact_and_relative_positions(spark, block_bits, rows_per_task):
    rng = Random(2)
    ids = [
        -(2**63),
        2**63 - 1,
        *range(-50, 200),
        *(rng.getrandbits(20) for _ in range(150)),
        *[77] * 300,
    ]
    rows = sorted(
        (row_id, part, f"{row_id}/{part}")
        for row_id in ids
        for part in range(rng.randint(1, 2))
    )
    unsorted_df = table(
        spark, rng.sample(rows, len(rows)), "id bigint, part int, payload string"
    )
    indexer = RowIndexer(unsorted_df, ["id", "part"], block_bits, rows_per_task)

    assert indexer.total == len(rows)
    assert sorted(to_sorted_rows(indexer.exact("at"))) == [
        (*row, idx) for idx, row in enumerate(rows)
    ]

    cutoffs = [-3, 1, 300, 310, len(rows) - 10, len(rows), 10_000]
    actual = [
        (*row, *(idx < cutoff for cutoff in cutoffs))
        for *row, idx in to_sorted_rows(indexer.relative_to(cutoffs, "at"))
    ]
    assert Counter(actual) == Counter(
        (*row, *(idx < cutoff for cutoff in cutoffs)) for idx, row in enumerate(rows)
    )


def test_star_join_takes_attributes_from_min_dimension_row_and_preserves_facts(spark):
    facts_df = table(spark, [("k",), ("k",), ("absent",), (None,)], "key string")
    dim_rows = [
        ("k", None, "a"),
        ("k", "x", None),
        ("k", "x", "c"),
        ("k", "y", "b"),
        (None, "n", "n"),
    ]
    dim_join = DimensionJoin(
        table(spark, dim_rows, "key string, one string, two string"),
        "key",
        {"first": "one", "second": "two"},
    )
    assert Counter(to_sorted_rows(star_join(facts_df, [dim_join], ["second"]))) == {
        ("k", "c"): 2,
        ("absent", None): 1,
        (None, None): 1,
    }
    with pytest.raises(ValueError, match="third"):
        star_join(facts_df, [dim_join], ["third"])


@pytest.mark.parametrize("longer_than", [0, 3])
def test_finds_gaps_across_time_buckets(spark, longer_than):
    rng = Random(3)
    starts = [(rng.choice("ab"), rng.randrange(-600, 600)) for _ in range(200)]
    interval_rows = [
        (key, start, start + rng.choice([1, 1, 2, 3, 5, 8, 60]))
        for key, start in starts
    ]
    expected = set()
    for key in "ab":
        covered = sorted(
            {
                tick
                for row_key, start, end in interval_rows
                if row_key == key
                for tick in range(start, end)
            }
        )
        expected |= {
            (key, prev_tick + 1, next_tick)
            for prev_tick, next_tick in pairwise(covered)
            if next_tick - prev_tick - 1 > longer_than
        }
    df = table(spark, interval_rows * 2, "key string, start bigint, end bigint")
    assert sorted(
        to_sorted_rows(intervals.find_gaps(df, ["key"], longer_than, stretch_bits=3))
    ) == sorted(expected)


def test_intervals_are_not_merged_when_gap_equals_threshold(spark):
    interval_rows = [
        ("a", 0, 100, 1),
        ("a", 5, 6, 1),
        ("a", 109, 109, 2),
        ("a", 119, 120, 1),
        ("b", 115, 116, 1),
    ]
    df = table(spark, interval_rows, "key string, start bigint, end bigint, n bigint")
    assert to_sorted_rows(intervals.merge_intervals(df, ["key"], 10, "n")) == [
        ("a", 0, 109, 4),
        ("a", 119, 120, 1),
        ("b", 115, 116, 1),
    ]


def compute_shortest_paths(edges):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    paths = []
    for source in list(adjacency):
        visited, frontier, hops = set(), {source}, 0
        while (
            frontier := {target for node in frontier for target in adjacency[node]}
            - visited
        ):
            visited, hops = visited | frontier, hops + 1
            paths += [(source, target, hops) for target in frontier]
    return sorted(paths)


def build_complex_graph_edges():
    """Build a long chain ending in a cycle, a self-loop, a random subgraph and a hub with high in- and out-degree."""
    rng = Random(4)
    random_edges = [
        (rng.randrange(100, 130), rng.randrange(100, 130)) for _ in range(45)
    ]
    hub_edges = [
        edge
        for n in range(40)
        for edge in ((10, 200 + n), (200 + n, 300), (300, 400 + n))
    ]
    return [
        *pairwise(range(22)),
        (21, 14),
        (50, 50),
        (3, 100),
        *random_edges,
        *hub_edges,
        (0, 1),
    ]


def test_transitive_closure(spark):
    edges = build_complex_graph_edges()
    assert sorted(
        to_sorted_rows(
            transitive_closure(table(spark, edges, "source int, target int"))
        )
    ) == compute_shortest_paths(edges)


@pytest.mark.parametrize(
    "edges",
    [build_complex_graph_edges(), list(pairwise(range(300)))],
    ids=["tangled", "chain"],
)
def test_reachable(spark, edges):
    reachable_df = reachable(
        table(spark, edges, "source int, target int"), F.col("source").isin(8, 50, 100)
    )
    assert sorted(to_sorted_rows(reachable_df)) == [
        path for path in compute_shortest_paths(edges) if path[0] in (8, 50, 100)
    ]


def test_connected_components(spark):
    rng = Random(5)
    edges = [
        *pairwise(rng.sample(range(1000, 1200), 200)),
        *build_complex_graph_edges(),
    ]
    edges += [(rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(50)]
    paths = compute_shortest_paths(edges + [edge[::-1] for edge in edges])
    component_by_node = {
        node: min(target for _, target, _ in node_paths)
        for node, node_paths in groupby(paths, lambda path: path[0])
    }
    components_df = connected_components(table(spark, edges, "a int, b int"), "a", "b")
    assert sorted(to_sorted_rows(components_df)) == [
        (node, component)
        for node, component in component_by_node.items()
        if node != component
    ]


@pytest.mark.parametrize("sites_per_cell", [2, 64])
def test_nearest_sites_at_poles_date_line_and_in_clusters(spark, sites_per_cell):
    rng = Random(6)

    def random_coordinates(cluster_size):
        uniform_points = [
            (rng.uniform(-90, 90), rng.uniform(-180, 180))
            for _ in range(cluster_size // 10)
        ]
        return uniform_points + [
            (-5 + rng.gauss(0, 1e-3), -35 + rng.gauss(0, 1e-3))
            for _ in range(cluster_size)
        ]

    def haversine_km(a, b):
        (lat1, lon1), (lat2, lon2) = map(math.radians, a), map(math.radians, b)
        lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        return (
            2
            * 6371
            * math.asin(min(1, math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term)))
        )

    sites = [
        (40.0, 11.0),
        (40.0, 9.0),
        (0.0, 0.0),
        (0.0, 0.0),
        (90.0, 5.0),
        (10.0, -179.9),
        *random_coordinates(200),
    ]
    points = [
        (40.0, 10.0),
        (0.0, 0.0),
        (89.0, -170.0),
        (10.0, 180.0),
        (-90.0, 0.0),
        *random_coordinates(100),
    ]
    schema = "latitude double, longitude double"
    sites_df = table(
        spark, [(*site, idx) for idx, site in enumerate(sites)], f"{schema}, site int"
    )
    results = to_sorted_rows(
        nearest_sites(
            table(spark, points * 2, schema), sites_df, "site", sites_per_cell
        )
    )

    assert len(results) == len(points)
    for *point, site_id, distance in results:
        distances = [haversine_km(point, site) for site in sites]
        assert site_id == next(
            idx
            for idx, site_distance in enumerate(distances)
            if site_distance <= min(distances) + 1e-10
        )
        assert distance == pytest.approx(min(distances), rel=1e-8, abs=0)


def test_frequent_values_stay_within_error_bounds_when_sketches_overflow(spark):
    id_col = F.col("id")
    value_col = (
        F.when(id_col % 3 == 0, -1)
        .when(id_col % 3 == 1, id_col)
        .otherwise(-F.floor(F.sqrt(id_col % 1000)) - 2)
    )
    df = spark.range(90_000, numPartitions=5).select(
        value_col.cast("string").alias("value")
    )
    exact_counts = Counter(value for (value,) in to_sorted_rows(df))
    min_support = 0.015
    max_error = 0.01
    estimated_counts = {
        value: count
        for value, count, _ in to_sorted_rows(
            frequent_values(df, "value", min_support, max_error)
        )
    }
    assert {
        value for value, count in exact_counts.items() if count >= min_support * 90_000
    } <= set(estimated_counts)
    assert all(
        exact_counts[value] >= (min_support - max_error) * 90_000
        for value in estimated_counts
    )
    assert all(
        abs(count - exact_counts[value]) <= max_error * 90_000
        for value, count in estimated_counts.items()
    )
