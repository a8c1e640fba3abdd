"""Sets of word shingles, represented as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seismart.llm.arrays import (
    hash_words,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    mix64,
    split_words,
)


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle sets of all texts and the size of each set.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_size``
    words produces a single shingle of all its words, and a text with no words produces none.
    """
    words, word_indexes, row_indexes = split_words(pc.ascii_lower(texts))
    word_counts = np.bincount(row_indexes, minlength=len(texts))
    padding = np.maximum(shingle_size - word_counts, 0)
    word_hashes = np.insert(
        hash_words(words)[word_indexes], np.repeat(np.cumsum(word_counts), padding), 0
    )

    window_hashes = word_hashes[: len(word_hashes) - shingle_size + 1].copy()
    for shift in range(1, shingle_size):
        window_hashes *= np.uint64(0x9E3779B97F4A7C15)
        window_hashes += word_hashes[shift : shift + len(window_hashes)]
    shingle_counts = np.where(
        word_counts > 0, word_counts + padding - shingle_size + 1, 0
    )
    shingles = mix64(
        window_hashes[
            concat_ranges(sizes_to_offsets(word_counts + padding)[:-1], shingle_counts)
        ]
    )

    for text_shingles in np.split(shingles, np.cumsum(shingle_counts)[:-1]):
        text_shingles.sort()
    row_indexes = np.repeat(np.arange(len(texts), dtype=np.int32), shingle_counts)
    distinct_indexes = run_starts(row_indexes, shingles)
    return shingles[distinct_indexes], np.bincount(
        row_indexes[distinct_indexes], minlength=len(texts)
    )
