from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from seismart.llm.top_k import quantize, segment_statistics, top_inner_products
from tests.llm.support import collect_multiset, make_corpus

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force(queries, candidates, k: int) -> Counter:
    expected = Counter()
    for query_id, query in queries:
        neg_scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        expected.update(
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1)
        )
    return expected


def run_top_k(spark, queries, candidates, k: int, **kwargs) -> Counter:
    return collect_multiset(
        top_inner_products(
            make_corpus(spark, queries, VECTOR_SCHEMA),
            make_corpus(spark, candidates, VECTOR_SCHEMA),
            k,
            **kwargs
        )
    )


def test_upper_bounds_hold_and_tighten_with_shorter_segments():
    vectors = np.random.default_rng(0).integers(-(10**7), 10**7, (100, 61))
    coarse, medium, fine = (
        stats @ stats.T
        for stats in (segment_statistics(vectors, length) for length in (32, 8, 2))
    )
    assert all(
        (bounds >= vectors @ vectors.T).all() for bounds in (coarse, medium, fine)
    )
    assert coarse.mean() > medium.mean() > fine.mean()


@pytest.mark.parametrize(("spread", "width"), [(2, 5), (40, 64), (10**8, 9)])
def test_matches_brute_force_across_multiple_blocks(spark, spread, width):
    rows = list(
        enumerate(
            np.random.default_rng(1).integers(-spread, spread, (400, width)).tolist()
        )
    )
    rows += [(vec_id, rows[0][1]) for vec_id in range(400, 600)]
    assert run_top_k(spark, rows[::5], rows, 7, block_rows=100) == brute_force(
        rows[::5], rows, 7
    )


def test_edge_case_rows(spark):
    valid_rows = [
        (-5, [1, 2, 3]),
        (1, []),
        (2, [0, 0, 0]),
        (3, [-4]),
        (3, [5, 5, 5, 5]),
        (2**63 - 1, [1, 2, 3]),
    ]
    valid_rows.append((8, [2**40, 0, 0]))
    rows = [*valid_rows, valid_rows[0], (None, [9, 9, 9]), (6, None), (7, [1, None, 1])]
    assert run_top_k(spark, rows, rows, 20) == brute_force(
        valid_rows, [*valid_rows, valid_rows[0]], 20
    )
    assert not run_top_k(spark, [], rows, 3) and not run_top_k(spark, rows, [], 3)


def test_large_vectors_are_scored_exactly(spark):
    rows = list(enumerate(np.random.default_rng(2).integers(-40, 40, (60, 3)).tolist()))
    rows += [
        (60, [2**55 + 1, 2**55 + 1, 3]),
        (61, [2**40, -(2**40), 5]),
        (62, [0, 0, 2**31]),
    ]
    rows += [(63, [-(2**50), -(2**50), 0])]
    assert run_top_k(spark, rows, rows, 30, block_rows=20) == brute_force(
        rows, rows, 30
    )


@pytest.mark.parametrize("component", [2**31, -(2**31) - 1])
def test_top_k_score_overflow_raises(spark, component):
    with pytest.raises(Exception, match="vectors 1 and 2 overflows"):
        run_top_k(spark, [(1, [2**32])], [(2, [component])], 1)


def test_quantized_components_may_exceed_long_range(spark):
    df = make_corpus(
        spark,
        [(1, [2.0**100, -(2.0**99), 1.0]), (2, [1.0, 2.0, 0.5])],
        "vec_id long, raw array<float>",
    )
    vectors = df.select("vec_id", quantize(F.col("raw"), 64).alias("vector"))
    assert set(collect_multiset(top_inner_products(vectors, vectors, 1))) == {
        (1, 1, 2, 2048),
        (2, 1, 1, 2048),
    }


def test_quantize(spark):
    values = [0.5, -0.001, 1 / 64, float("nan"), float("inf"), -float("inf"), None]
    vectors = make_corpus(spark, [(values,)], "embedding array<float>")
    assert vectors.select(quantize(F.col("embedding"), 64)).first()[0] == [
        32,
        -1,
        1,
        None,
        None,
        None,
        None,
    ]
