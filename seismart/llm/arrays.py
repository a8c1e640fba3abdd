"""NumPy and Arrow helpers used inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text a task processes at a time, since intermediate arrays are many times larger than the text.
CHUNK_BYTES = 2 << 20

Values = pa.Array | pa.ChunkedArray


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run. A new run starts whenever any key changes."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    starts = run_starts(*keys)
    return starts, np.diff(starts, append=len(keys[0]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def flatten_bytes(values: Values) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of non-null string or binary values."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of ``values`` into a binary value, which Spark transfers much faster than a numeric array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(values: Values, dtype: type | str) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``pack``, returning the flat numeric array and the element count of each binary value."""
    data, offsets = flatten_bytes(values)
    numbers = data.view(dtype)
    return numbers, np.diff(offsets) // numbers.itemsize


def iter_text_slices(texts: Values, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices covering about ``chunk_bytes`` bytes each, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy() + 1
    chunk_starts = run_starts(sizes_to_offsets(sizes)[:-1] // chunk_bytes).tolist()
    return (slice(start, end) for start, end in pairwise([*chunk_starts, len(texts)]))


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``chunk_bytes`` bytes in its ``text`` column."""
    yield from (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], chunk_bytes)
    )
    # Python workers are reused across tasks, and their allocators would otherwise retain the freed memory.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace. Return the vocabulary, plus each word's vocabulary index and source text index."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32),
        pc.list_value_length(word_lists).to_numpy(),
    )
    is_word = pc.binary_length(words).to_numpy() > 0
    if not is_word.all():
        words = words.filter(is_word)
        text_indices = text_indices[is_word]
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), text_indices


def mask_disallowed_bytes(texts: pa.Array, allowed_bytes: bytes) -> pa.Array:
    """Replace every byte that is not in ``allowed_bytes`` with a space."""
    table = bytes(byte if byte in allowed_bytes else ord(" ") for byte in range(256))
    data, offsets = flatten_bytes(texts)
    return pack(np.frombuffer(data.tobytes().translate(table), np.uint8), offsets).view(
        pa.string()
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.cast(pa.binary()).to_numpy(False)),
        np.uint64,
        len(words),
    )
