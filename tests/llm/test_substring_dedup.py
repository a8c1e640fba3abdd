import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from seismart.llm import frames
from seismart.llm.substring_dedup import remove_repeated_passages
from seismart.llm.suffix_array import permuted_lcp_array, suffix_array
from tests.llm.support import (
    make_corpus,
    apply_random_edits,
    edge_case_rows,
    random_text,
)


def brute_force(rows, min_length: int) -> Counter:
    rows, first_doc_by_substring, expected = (
        [(doc_id, (text or "").encode()) for doc_id, text in rows],
        {},
        Counter(),
    )
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - min_length + 1):
            first_doc_by_substring.setdefault(data[start : start + min_length], doc_id)
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1 if doc_id is not None else 0):
            if first_doc_by_substring[data[start : start + min_length]] < doc_id:
                removal_mask[start : start + min_length] = b"\1" * min_length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        expected[doc_id, len(data), sum(removal_mask), spans, remaining_bytes] += 1
    return expected


def run_substring_dedup(spark, rows, **kwargs) -> Counter:
    results = remove_repeated_passages(make_corpus(spark, rows), **kwargs).collect()
    return Counter(
        (row.doc_id, row.n_bytes, row.n_removed, tuple(map(tuple, row.spans)), row.kept)
        for row in results
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.binary(max_size=80)
    | st.lists(st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"abaab"])).map(b"".join)
)
@example(b"ab" * 300 + b"\0" * 200)
def test_suffix_array_and_lcp_array(data):
    symbols = np.frombuffer(data, np.uint8)
    suffix_starts = suffix_array(symbols)
    suffixes = [data[start:] for start in suffix_starts]
    assert suffixes == sorted(data[start:] for start in range(len(data)))
    expected = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert (
        permuted_lcp_array(symbols, suffix_starts)[suffix_starts].tolist() == expected
    )


def test_edge_case_rows_and_min_length_boundary(spark):
    text = random_text(20, 100)
    rows = [
        *edge_case_rows(),
        (1, text),
        (2, f"<{text[:50]}>"),
        (3, f"<{text[100:149]}>"),
    ]
    rows += [
        (4, text[200:250] + text[300:350]),
        (5, "p" * 30),
        (6, "q" * 30),
        (7, "p" * 30 + "q" * 30),
    ]
    rows += [(8, random_text(21, 20) * 3), (9, "z" * 40_000), (10, "z" * 50)]
    actual = run_substring_dedup(spark, rows)
    assert actual == brute_force(rows, 50)
    assert {row[0]: row[2] for row in actual if row[0] in range(1, 11) and row[2]} == {
        2: 50,
        4: 100,
        10: 50,
    }


@pytest.mark.parametrize("broadcast_rows", [frames.BROADCAST_ROWS, 0])
def test_skewed_shards_are_split(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    shared_passage = random_text(30, 40)
    texts = [
        f"{random_text(seed, 9)} {shared_passage} {random_text(-seed, 9)}"
        for seed in range(100, 250)
    ]
    texts += [
        apply_random_edits(random_text(31, 200), seed, 3) for seed in range(40)
    ] + [random_text(32, 50)] * 200
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    assert run_substring_dedup(spark, rows, shard_bytes=4000) == brute_force(rows, 50)


def test_short_strings_over_two_letter_alphabet(spark):
    rng = random.Random(1)
    rows = [
        (rng.randrange(50), "".join(rng.choices("aé", k=rng.randrange(40))))
        for _ in range(80)
    ]
    assert run_substring_dedup(spark, rows, min_length=13) == brute_force(rows, 13)


def test_empty_and_single_document_tables(spark):
    assert not run_substring_dedup(spark, [])
    assert run_substring_dedup(spark, [(1, random_text(1, 30))]) == brute_force(
        [(1, random_text(1, 30))], 50
    )
