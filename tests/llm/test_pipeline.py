from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from seismart.runtime import materialize
from tests.llm.support import make_corpus, apply_random_edits
from tests.llm.test_language_id import random_sentence

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    clean_rows = [
        (n, random_sentence(lang, n, 150), lang, "abc"[n % 3], None)
        for n, lang in enumerate(["aa", "bb", "cc"] * 20)
    ]
    long_text = random_sentence("bb", 1000, 3000)
    unidentifiable_rows = [
        (100, None, "aa", "a", 0),
        (101, "", None, None, None),
        (102, "12 34", "bb", "b", 5),
        (None,) * 5,
    ]
    null_metadata_rows = [
        (103, long_text, None, None, None),
        (None, random_sentence("cc", 1001, 50), "cc", "c", None),
    ]
    duplicate_rows = [
        (104, *clean_rows[0][1:]),
        clean_rows[1],
        (105, apply_random_edits(long_text, 1, 20), "bb", "a", None),
    ]
    documents = make_corpus(
        spark,
        clean_rows + unidentifiable_rows + null_metadata_rows + duplicate_rows,
        DOCUMENT_SCHEMA,
    )

    results, df = [], documents
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == documents.dtypes
        df = materialize(stage(spark, df, str(tmp_path)))
        results.append(df.collect())
    identified, exact_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in result) for result in results[:-1]
    )

    assert identified == Counter(
        row[0] for row in clean_rows + null_metadata_rows + duplicate_rows
    )
    assert identified - exact_deduped == Counter(
        [0, 1]
    ) and exact_deduped - near_deduped == Counter([105])
    assert set(mixed) <= set(near_deduped) and set(mixed.values()) == {1, 2}
    assert Counter(seq.doc_id for seq in results[-1] if seq.start == 0) == mixed


@pytest.fixture
def uncleaned(spark):
    """Return a corpus with rows that earlier stages would remove: null and empty texts, and a duplicate row."""
    duplicate_row = (1, random_sentence("aa", 1, 40), "aa", "a", None)
    rows = [
        duplicate_row,
        duplicate_row,
        (2, random_sentence("bb", 2, 20_000), None, None, None),
        (None, "no id", "aa", "a", 5),
    ]
    return make_corpus(
        spark,
        [*rows, (3, None, "aa", "a", 0), (4, "", "bb", "b", 0), (None,) * 5],
        DOCUMENT_SCHEMA,
    )


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (corpus_pipeline.deduplicate_exactly, [1, 2, None, 4]),
        (corpus_pipeline.deduplicate_near_copies, [1, 2, None, 3, 4, None]),
        (corpus_pipeline.mix_sources, [1, 1, 1, 1, 2, None, None]),
    ],
)
def test_intermediate_stage_runs_without_upstream_stages(
    spark, tmp_path, uncleaned, stage, expected
):
    result = stage(spark, uncleaned, str(tmp_path))
    assert result.dtypes == uncleaned.dtypes
    assert Counter(row.doc_id for row in result.collect()) == Counter(expected)


def test_packing_runs_without_upstream_stages(spark, tmp_path, uncleaned):
    first_sequences = (
        corpus_pipeline.pack_sequences(spark, uncleaned, str(tmp_path))
        .where("start = 0")
        .collect()
    )
    assert Counter(seq.doc_id for seq in first_sequences) == Counter(
        [1, 1, 2, None, 3, 4, None]
    )
    assert Counter(
        seq.doc_id for seq in first_sequences if seq.doc_tokens == 1
    ) == Counter([3, 4, None])


def test_sequences_follow_training_order(spark, tmp_path, unmerged_partitions):
    rows = [(n, "one two three", "aa", "abc"[n % 3], 13) for n in range(150)]
    mixed_dir = tmp_path / "mixed"
    corpus_pipeline.mix_sources(
        spark, make_corpus(spark, rows, DOCUMENT_SCHEMA), str(tmp_path)
    ).write.parquet(str(mixed_dir))
    ids_by_part = [
        pq.read_table(part_file)["doc_id"].to_pylist()
        for part_file in sorted(mixed_dir.glob("part-*"))
    ]

    packed = corpus_pipeline.pack_sequences(
        spark, spark.read.parquet(str(mixed_dir)), str(tmp_path)
    )
    assert len(ids_by_part) > 1
    assert [seq.doc_id for seq in sorted(packed.collect())] == [
        doc_id for ids in ids_by_part for doc_id in ids
    ]


def test_empty_table(spark, tmp_path):
    make_corpus(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
