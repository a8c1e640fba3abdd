import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seismart.llm import frames
from seismart.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    near_duplicate_components,
)
from seismart.llm.voronoi import Region
from tests.llm.support import (
    collect_multiset,
    make_corpus,
    apply_random_edits,
    edge_case_rows,
    random_text,
    random_words,
)


def shingles(text: str | None, width: int) -> frozenset:
    words = tuple((text or "").encode().lower().split())
    return frozenset(
        words[start : start + width]
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def roots(sets, threshold: Fraction) -> list[int]:
    root_ids = list(range(len(sets)))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if (
            root_ids[i] != root_ids[j]
            and not a.isdisjoint(b)
            and len(a & b) >= threshold * len(a | b)
        ):
            low, high = sorted((root_ids[i], root_ids[j]))
            root_ids = [low if root == high else root for root in root_ids]
    return root_ids


def brute_force(rows, config: JaccardJoin) -> Counter:
    sets = [shingles(text, config.width) for _, text in rows]
    root_ids = roots(sets, config.ratio)
    min_id_by_root = {}
    for (doc_id, _), root in zip(rows, root_ids):
        if doc_id is not None:
            min_id_by_root[root] = min(doc_id, min_id_by_root.get(root, doc_id))
    return Counter(
        (doc_id, len(shingle_set), min_id_by_root.get(root))
        for (doc_id, _), shingle_set, root in zip(rows, sets, root_ids)
    )


def random_walk_sets(seed: int) -> list[set[int]]:
    """Generate sets by random walk so that similar pairs cross region boundaries under any partitioning."""
    rng, sets = random.Random(seed), [set(range(30))]
    for _ in range(120):
        parent = sorted(rng.choice(sets[-3:]))
        inherited = rng.sample(parent, max(len(parent) - rng.randrange(5), 1))
        sets.append({*inherited, *rng.sample(range(300), rng.randrange(5))})
    return rng.sample(sets, len(sets))


def make_region(sets, threshold: Fraction) -> Region:
    values = np.array(
        [value for shingle_set in sets for value in sorted(shingle_set)], np.uint64
    )
    return Region(
        values,
        np.array([len(shingle_set) for shingle_set in sets]),
        np.arange(len(sets)),
        threshold,
    )


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.integers(),
    st.sampled_from(["0.3", "0.8", "0.85", "0.95", "1"]),
    st.integers(1, 12),
)
def test_region_join_finds_connected_components(seed, threshold, num_pivots):
    sets = random_walk_sets(seed)
    threshold = Fraction(threshold)
    region = make_region(sets, threshold)
    region.join(num_pivots)
    assert region.roots.tolist() == roots(sets, threshold)


@pytest.mark.parametrize("seed", range(5))
def test_region_split_colocates_similar_pairs_and_reduces_comparisons(seed):
    sets = random_walk_sets(seed)
    threshold = Fraction("0.85")
    membership = make_region(sets, threshold).split(np.arange(len(sets)), 8)
    for (a, membership_a), (b, membership_b) in combinations(
        zip(sets[8:], membership), 2
    ):
        assert (
            len(a & b) < threshold * len(a | b) or (membership_a & membership_b).any()
        )
    assert membership.sum() > len(membership)
    assert (membership.sum(axis=0) ** 2).sum() < len(membership) ** 2


def test_edge_case_rows_and_threshold_boundary(spark):
    base_words = random_words(7, 23)
    other_words = random_words(8, 23)
    rows = [
        *edge_case_rows(),
        (1, " ".join(base_words)),
        (2, " ".join(base_words[:20])),
        (3, " ".join(other_words)),
        (4, " ".join(other_words[:19])),
    ]
    rows += [(5, "a b"), (6, " A\tB\n"), (7, "b a"), (8, "É"), (9, "é")]
    rows += [(10, "a a a a a a"), (11, "a a a a"), (12, "a a")]
    config = JaccardJoin(4, 0.85)
    actual = collect_multiset(
        near_duplicate_components(make_corpus(spark, rows), config)
    )
    assert actual == brute_force(rows, config)
    assert (2, 17, 1) in actual and (4, 16, 4) in actual


def test_oversized_regions_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    words = random_words(11, 700)
    shared_passage = random_text(12, 150)
    texts = [
        " ".join(words[start : start + 60]) for start in range(0, 640, 4) if start % 100
    ]
    texts += [apply_random_edits(random_text(13, 200), seed, 1) for seed in range(80)]
    texts += [
        apply_random_edits(random_text(14, 120), seed, 1 + seed % 3)
        for seed in range(70)
    ]
    texts += [
        f"{shared_passage} {random_text(seed, 10 + seed % 20)}"
        for seed in range(100, 150)
    ]
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    config = JaccardJoin(4, 0.85, pivots=4, task_load=30_000)
    assert collect_multiset(
        near_duplicate_components(make_corpus(spark, rows), config)
    ) == brute_force(rows, config)


def test_deduplication_keeps_one_full_row_per_component(spark):
    text = random_text(1, 300)
    documents = make_corpus(
        spark,
        [
            (None, text),
            *[(5, apply_random_edits(text, 1, 2))] * 2,
            (7, text),
            (8, None),
            (9, ""),
        ],
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    assert collect_multiset(deduplicated.select("doc_id", "key")) == Counter(
        [(5, "key"), (8, "key"), (9, "key")]
    )


def test_empty_table(spark):
    assert near_duplicate_components(make_corpus(spark, [])).isEmpty()
