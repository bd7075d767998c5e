"""Shingle sets and min-max hash signatures (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard
similarity, and the same holds for the maximum. Keeping both gives two unbiased estimates per hash
evaluation, with slightly lower variance than two independent minima.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from insightmill.llm.arrow_batches import (
    iter_bounded_slices,
    to_list_array,
    sizes_to_offsets,
)
from insightmill.llm.key_arrays import combine_hashes
from insightmill.llm.word_arrays import (
    hash_distinct_words,
    concat_ranges,
    split_words,
    window_hashes,
)


@dataclass(frozen=True)
class MinMaxHasher:
    """Computes shingles of `shingle_words` words and LSH signatures of `bands` * `band_size` values.

    With the defaults, 64 permutations give 32 bands. Two sets with similarity 0.75 then match in no
    band with probability (1 - 0.75 ** 4) ** 32, or about five in a million.
    """

    shingle_words: int = 5
    bands: int = 32
    band_size: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_size) < 1 or self.bands % 2:
            raise ValueError(
                "sizes must be positive, and the bands even: half of minima and half of maxima"
            )

    def sign(self, docs: DataFrame) -> DataFrame:
        """Replace `text` with `n_shingles`, a `digest` of the shingle set, and the LSH `buckets`, one per band."""

        def sign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in iter_bounded_slices(batches, "text"):
                sets = self.shingle_sets(batch["text"])
                sizes = np.array([len(shingles) for shingles in sets])
                buckets = self._buckets(
                    self.signatures([shingles for shingles in sets if len(shingles)])
                )
                yield _replace_text_column(
                    batch,
                    n_shingles=pa.array(sizes),
                    digest=pa.array(map(xxhash.xxh3_128_digest, sets)),
                    buckets=to_list_array(
                        sizes_to_offsets(self.bands * (sizes > 0)), buckets.ravel()
                    ),
                )

        output_schema = f"{docs.drop('text').schema.toDDL()}, n_shingles bigint, digest binary, buckets array<bigint>"
        return docs.mapInArrow(sign_batches, output_schema)

    def shingle(self, docs: DataFrame) -> DataFrame:
        """Replace `text` with its set of `shingles`, encoded as sorted 64-bit hashes."""

        def shingle_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_bounded_slices(batches, "text"):
                serialized_sets = [
                    shingles.tobytes() for shingles in self.shingle_sets(batch["text"])
                ]
                yield _replace_text_column(batch, shingles=pa.array(serialized_sets))

        return docs.mapInArrow(
            shingle_batches, f"{docs.drop('text').schema.toDDL()}, shingles binary"
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text after ASCII lowercasing.

        A text with at least one word but fewer than `shingle_words` is padded to a single shingle.
        """
        words, offsets = split_words(pc.ascii_lower(texts))
        vocab_hashes, word_indices = hash_distinct_words(words)
        word_counts = np.diff(offsets)
        padded_offsets = sizes_to_offsets(
            np.where(word_counts > 0, np.maximum(word_counts, self.shingle_words), 0)
        )
        word_hashes = np.zeros(padded_offsets[-1], np.uint64)
        word_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = vocab_hashes[0][
            word_indices
        ]
        shingle_hashes = window_hashes(word_hashes, self.shingle_words)
        sets = []
        for start, stop in pairwise(padded_offsets.tolist()):
            sorted_hashes = np.sort(
                shingle_hashes[start : max(start, stop - self.shingle_words + 1)]
            )
            sets.append(
                np.concatenate(
                    [
                        sorted_hashes[:1],
                        sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                    ]
                )
            )
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set: its minimum under each permutation, then its maxima. Sets must be non-empty."""
        num_permutations = self.bands * self.band_size // 2
        signatures = np.empty((2, num_permutations, len(sets)), np.uint32)
        if sets:
            shingles = np.concatenate(sets).astype(np.uint32)
            starts = sizes_to_offsets(np.array(list(map(len, sets))))[:-1]
            coefficients = np.random.RandomState(self.seed).randint(
                2**32, size=(num_permutations, 2), dtype=np.uint32
            )
            for index, (multiplier, increment) in enumerate(coefficients):
                permuted = shingles * (multiplier | 1) + increment
                signatures[0, index] = np.minimum.reduceat(permuted, starts)
                signatures[1, index] = np.maximum.reduceat(permuted, starts)
        return signatures.reshape(2 * num_permutations, -1).T

    def _buckets(self, signatures: np.ndarray) -> np.ndarray:
        banded = signatures.astype(np.uint64).reshape(-1, self.bands, self.band_size)
        buckets = np.tile(
            np.arange(1, self.bands + 1, dtype=np.uint64), (len(banded), 1)
        )
        for position in range(self.band_size):
            buckets = combine_hashes(buckets, banded[:, :, position])
        return buckets.view(np.int64)


def _replace_text_column(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    other_columns = {name: batch[name] for name in batch.schema.names if name != "text"}
    return pa.record_batch(other_columns | columns)
