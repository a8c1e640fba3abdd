import hashlib
from collections import Counter, defaultdict

from seismart.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import collect_multiset, make_corpus, edge_case_rows


def brute_force(rows) -> Counter:
    ids_by_text = defaultdict(list)
    expected = Counter()
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        digest = hashlib.sha256(text.encode()).digest()
        expected.update(
            (doc_id, ids[0], len(ids), index == 0, digest)
            for index, doc_id in enumerate(ids)
        )
    return expected


def test_edge_case_rows(spark):
    assert collect_multiset(
        find_exact_duplicates(make_corpus(spark, edge_case_rows()))
    ) == brute_force(edge_case_rows())


def test_distinct_texts_with_the_same_blocks_are_not_duplicates(spark):
    texts = ["ab", "abab", "ababab", "abababab", "aba", "ab\0"]
    texts += ["abcd", "cdab", "abcdab", "ababcd", "abé", "abè", "Ab"]
    rows = list(enumerate(texts * 2))
    assert collect_multiset(
        find_exact_duplicates(make_corpus(spark, rows), block_bytes=2)
    ) == brute_force(rows)


def test_group_spanning_all_partitions_gets_one_group_id(spark, unmerged_partitions):
    rows = [
        (doc_id, "same" * 3 if doc_id % 10 else f"same{doc_id}")
        for doc_id in range(25_000)
    ]
    assert collect_multiset(
        find_exact_duplicates(make_corpus(spark, rows), block_bytes=4)
    ) == brute_force(rows)


def test_deduplication_keeps_one_full_row_per_text(spark):
    documents = make_corpus(
        spark, [(1, "a"), (2, "a"), (2, "a"), (2, "b"), (None, "c"), (3, None), (4, "")]
    )
    deduplicated = drop_exact_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    assert collect_multiset(deduplicated.select("doc_id", "text", "key")) == Counter(
        [(2, "a", "key"), (2, "b", "key"), (None, "c", "key"), (4, "", "key")]
    )


def test_empty_table(spark):
    assert drop_exact_duplicates(make_corpus(spark, [])).isEmpty()
