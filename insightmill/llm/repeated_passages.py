"""Substring deduplication: remove word sequences that occur more than once, using a count-min sketch as a prefilter.

The first pass builds a sparse sketch of each block's windows: one short hash code per window, which determines
its counters. The sketches are merged per shard, so the full sketch scales with the corpus and is never held on
one machine. It can only overestimate, so every repeated window passes the filter, with a false positive rate of
about 2%. The second pass counts only these candidates, grouped by their full 126-bit fingerprints.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insightmill.llm.arrow_batches import (
    from_bytes,
    to_list_array,
    sizes_to_offsets,
    to_bytes,
)
from insightmill.llm.blocks import (
    Block,
    count_keys_globally,
    group_into_blocks,
    map_blocks,
    choose_shard_count,
    stored,
)
from insightmill.llm.documents import select_id_and_text
from insightmill.llm.key_arrays import hashes_to_keys, combine_hashes, unpack
from insightmill.llm.word_arrays import (
    hash_distinct_words,
    concat_ranges,
    split_words,
    window_hashes,
)
from insightmill.sources import files

# Hash bits beyond those needed to index every window, to keep collisions rare.
_EXTRA_HASH_BITS = 7
_RESULT_SCHEMA = """doc_id bigint, n_words bigint, n_removed bigint, text string,
    removed array<struct<start bigint, stop bigint>>"""


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    sketch_depth: int = 3,
    counters_per_window: float = 4,
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that occurs more than once in `docs`.

    Returns one row per input row, regardless of its id: `doc_id`, `n_words`, `n_removed`, the remaining words
    joined by spaces as `text`, and the `removed` spans as word index ranges `[start, stop)`. All occurrences
    are removed, including repeats within one text and across duplicate rows. Nothing is removed from texts
    that are null or shorter than a window. The sketch size affects only performance, never the result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    spark = docs.sparkSession
    folder = files.scratch_path(spark, "passages")

    def build_block(batch: pa.RecordBatch) -> Block:
        return {
            "docs": to_bytes(batch),
            "word_count": len(split_words(batch["text"])[0]),
        }

    doc_blocks = group_into_blocks(
        select_id_and_text(docs), "text", "docs binary, word_count bigint", build_block
    )
    blocks = stored(doc_blocks, f"{folder}/blocks")
    word_count = blocks.agg(F.sum("word_count")).first()[0] or 0
    num_shards = choose_shard_count(spark, word_count)
    code_bits = word_count.bit_length() + _EXTRA_HASH_BITS

    def get_sketch_keys(block: Block) -> np.ndarray:
        return hashes_to_keys(
            *_CandidateWindows(block, window).fingerprints(halves=1), bits=code_bits
        )

    def get_candidate_keys(block: Block) -> np.ndarray:
        return hashes_to_keys(
            *_CandidateWindows(block, window, "estimates").fingerprints(halves=2)
        )

    def remove_duplicate_spans(block: Block) -> pa.RecordBatch:
        return _CandidateWindows(block, window, "estimates", "counts").cut_out()

    estimate_counts = partial(
        count_min_estimates, depth=sketch_depth, counters_per_code=counters_per_window
    )
    blocks = blocks.join(
        count_keys_globally(
            blocks, num_shards, get_sketch_keys, "estimates", folder, estimate_counts
        ),
        "block",
    )
    blocks = blocks.join(
        count_keys_globally(blocks, num_shards, get_candidate_keys, "counts", folder),
        "block",
    )
    return map_blocks(blocks, _RESULT_SCHEMA, remove_duplicate_spans)


def count_min_estimates(
    codes: np.ndarray, counts: np.ndarray, depth: int, counters_per_code: float
) -> np.ndarray:
    """Merge the blocks' sparse sketches into `depth` rows of counters and return each code's minimum, capped at 2."""
    width = int(counters_per_code * len(counts)) + 1
    estimates = np.full(len(counts), 2.0)
    for row in range(depth):
        buckets = (combine_hashes(codes[0].view(np.uint64), row) % width).view(np.int64)
        estimates = np.minimum(estimates, np.bincount(buckets, counts, width)[buckets])
    return estimates.astype(np.int64)


class _CandidateWindows:
    """The sliding word windows of a block's texts, filtered to those with a count above 1 in all `count_columns`."""

    def __init__(self, block: Block, width: int, *count_columns: str):
        self.docs = from_bytes(block["docs"])
        self.width = width
        self.words, self.offsets = split_words(self.docs["text"])
        self.starts = concat_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - width + 1, 0)
        )
        for column in count_columns:
            self.starts = self.starts[unpack(block[column])[0] > 1]

    def fingerprints(self, halves: int) -> list[np.ndarray]:
        word_hashes, word_indices = hash_distinct_words(self.words)
        return [
            window_hashes(half[word_indices], self.width)[self.starts]
            for half in word_hashes[:halves]
        ]

    def cut_out(self) -> pa.RecordBatch:
        doc_indices = np.searchsorted(self.offsets, self.starts, side="right") - 1
        is_span_start = (np.diff(self.starts, prepend=0) > self.width) | (
            np.diff(doc_indices, prepend=-1) > 0
        )
        starts, doc_indices = self.starts[is_span_start], doc_indices[is_span_start]
        stops = self.starts[np.roll(is_span_start, -1)] + self.width
        keep_mask = np.ones(len(self.words), bool)
        keep_mask[concat_ranges(starts, stops - starts)] = False
        kept_offsets = sizes_to_offsets(keep_mask)[self.offsets]
        spans = pa.StructArray.from_arrays(
            [bounds - self.offsets[doc_indices] for bounds in (starts, stops)],
            ["start", "stop"],
        )
        return pa.record_batch(
            {
                "doc_id": self.docs["doc_id"],
                "n_words": np.diff(self.offsets),
                "n_removed": np.diff(self.offsets - kept_offsets),
                "text": pc.binary_join(
                    to_list_array(
                        kept_offsets, self.words.filter(keep_mask).cast(pa.string())
                    ),
                    " ",
                ),
                "removed": to_list_array(
                    np.searchsorted(doc_indices, np.arange(len(self.offsets))), spans
                ),
            }
        )
