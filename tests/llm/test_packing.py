import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seismart.llm.packing import pack_documents
from seismart.llm.tokens import Encoder
from tests.llm.support import collect_multiset, make_corpus, edge_case_rows, random_text

FRAGMENTS = ["<|endoftext|>", "<|ENDOFTEXT|>", "It", "'s", "'S"]
FRAGMENTS += [
    " ",
    "\x0b",
    "\x1c",
    "\u00a0",
    "\u0301",
    "Σ",
    ",",
    ".",
    "12",
    "!?#",
    "ÉßÿЖ",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request, tokenizer_dir):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, request.param))
    return tokenizer, Encoder(tokenizer.to_str(), 2)


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return os.path.join(tokenizer_dir, "word_bpe_49k.json")


def brute_force(
    rows, tokenizer_file: str, eos_token_id: int, max_length: int
) -> Counter:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            eos_token_id,
        ]
        start = 0
        while start < len(token_ids):
            length = min(max_length, 1 << (len(token_ids) - start).bit_length() - 1)
            expected[
                doc_id,
                len(token_ids),
                start,
                length,
                tuple(token_ids[start : start + length]),
            ] += 1
            start += length
    return expected


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_fast_paths_match_tokenizer_ids(encoders, texts):
    tokenizer, encoder = encoders
    token_ids, lengths = encoder.encode(pa.array(texts))
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert [
        doc_token_ids.tolist()
        for doc_token_ids in np.split(token_ids, np.cumsum(lengths)[:-1])
    ] == expected


@pytest.mark.parametrize(("end_id", "dtype"), [(2, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_round_trip(spark, tokenizer_file, end_id, dtype):
    sequences = (
        pack_documents(make_corpus(spark, edge_case_rows()), tokenizer_file, end_id)
        .orderBy("sequence_id")
        .collect()
    )
    actual = Counter(
        (
            seq.doc_id,
            seq.doc_tokens,
            seq.start,
            seq.length,
            tuple(np.frombuffer(seq.tokens, dtype)),
        )
        for seq in sequences
    )
    assert actual == brute_force(edge_case_rows(), tokenizer_file, end_id, 4096)
    assert [seq.sequence_id for seq in sequences] == list(range(len(sequences)))
    assert [seq.length for seq in sequences] == sorted(
        (seq.length for seq in sequences), reverse=True
    )


def test_length_buckets_follow_sort_order_and_fill_batches(spark, tokenizer_file):
    documents = make_corpus(
        spark, [(doc_id, random_text(doc_id, doc_id % 40)) for doc_id in range(300)]
    )
    packed = pack_documents(
        documents,
        tokenizer_file,
        2,
        max_length=32,
        batch_tokens=64,
        order=-F.col("doc_id"),
    )
    sequences = packed.orderBy("sequence_id").collect()
    assert sequences == sorted(
        sequences, key=lambda seq: (-seq.length, -seq.doc_id, seq.start)
    )
    batch_sizes = Counter((seq.length, seq.batch) for seq in sequences)
    assert all(
        size * length == 64 or (length, batch + 1) not in batch_sizes
        for (length, batch), size in batch_sizes.items()
    )


def test_packing_is_independent_of_partitioning(spark, tokenizer_file):
    documents = make_corpus(
        spark, [(doc_id % 90, random_text(doc_id % 100, 30)) for doc_id in range(200)]
    )
    original, repartitioned = (
        collect_multiset(pack_documents(df, tokenizer_file, 2))
        for df in (documents, documents.repartition(5))
    )
    assert original == repartitioned


def test_production_tokenizer_uses_both_fast_paths(tokenizer_file):
    encoder = Encoder(Tokenizer.from_file(tokenizer_file).to_str(), 2)
    assert encoder._by_word and encoder._by_piece


def test_empty_table_and_invalid_max_length(spark, tokenizer_file):
    assert pack_documents(make_corpus(spark, []), tokenizer_file, 2).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(make_corpus(spark, []), tokenizer_file, 2, max_length=100)
