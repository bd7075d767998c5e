"""Vectorized word splitting and n-gram hashing, for use on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from insightmill.llm.arrow_batches import sizes_to_offsets
from insightmill.llm.key_arrays import combine_hashes


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and each text's offset into them."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(non_empty),
        sizes_to_offsets(non_empty)[
            sizes_to_offsets(word_lists.value_lengths().to_numpy())
        ],
    )


def hash_distinct_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 128-bit hashes of the distinct words, as two uint64 rows, and each word's index into them."""
    dict_encoded = pc.dictionary_encode(words)
    distinct_words = dict_encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, distinct_words)), np.uint64
    )
    return (
        np.ascontiguousarray(digests.reshape(-1, 2).T),
        dict_encoded.indices.to_numpy(),
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive hashes by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_width = current_width + step
    return hashes


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = sizes_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
