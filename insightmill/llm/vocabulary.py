"""Batched byte-level BPE encoding and decoding, for use on executors."""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from insightmill.llm.arrow_batches import to_list_array, sizes_to_offsets

# The vectorized merge takes one iteration per byte, so longer pre-tokens are merged individually.
_MAX_ROW_WIDTH = 40


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one pre-token as token ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    heap = [
        (ranks[pair], i, i + 2)
        for i in range(size - 1)
        if (pair := piece[i : i + 2]) in ranks
    ]
    heapq.heapify(heap)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = next_start[start]
        if middle >= stop or next_start[middle] != stop:
            continue
        next_start[start], next_start[middle], prev_start[stop] = stop, size + 1, start
        if start and (candidate := piece[prev_start[start] : stop]) in ranks:
            heapq.heappush(heap, (ranks[candidate], prev_start[start], stop))
        if stop < size and (candidate := piece[start : next_start[stop]]) in ranks:
            heapq.heappush(heap, (ranks[candidate], start, next_start[stop]))
    return [
        ranks[piece[start:stop]]
        for start, stop in enumerate(next_start)
        if stop <= size
    ]


class Vocabulary:
    """A BPE vocabulary in which a token's rank is also its id. It must contain all 256 single-byte tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._ranks = ranks
        self._no_token = max(id_to_token) + 1
        self._tokens = pa.array(
            map(id_to_token.get, range(self._no_token + 1)), pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(pair_ranks), dtype=np.int64)
        self._pair_ids = np.array([*pair_ranks.values(), self._no_token], np.int32)

    def encode(self, pre_tokens: list[list[str]]) -> pa.ListArray:
        """Encode each list of pre-tokens as token ids. Each distinct pre-token is merged only once."""
        pre_token_lists = pa.array(pre_tokens, pa.list_(pa.binary()))
        dict_encoded = pc.dictionary_encode(pre_token_lists.values)
        ids = self._merge(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(pre_token_lists.offsets), ids.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        ids = id_lists.flatten().fill_null(self._no_token).to_numpy()
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > self._no_token), self._no_token, ids)
        )
        decoded = pc.binary_join(
            to_list_array(
                sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
                tokens,
            ),
            b"",
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)

    def _merge(self, pieces: pa.Array) -> pa.ListArray:
        """Batch version of `merge_bytes`. Each piece gets one output slot per byte; its ids fill the leading slots."""
        sizes = pc.binary_length(pieces).to_numpy()
        offsets = sizes_to_offsets(sizes)
        content = pc.binary_join(
            to_list_array(np.array([0, len(pieces)]), pieces), b""
        )[0].as_py()
        out_ids = np.full(len(content), self._no_token, np.int32)
        out_ids[offsets[:-1]] = pc.index_in(pieces, self._tokens).fill_null(
            self._no_token
        )

        needs_merge = out_ids[offsets[:-1]] == self._no_token
        starts = offsets[:-1][needs_merge]
        sizes = sizes[needs_merge]
        self._merge_side_by_side(
            self._byte_ids[np.frombuffer(content, np.uint8)], starts, sizes, out_ids
        )
        for start, size in zip(
            starts[sizes > _MAX_ROW_WIDTH], sizes[sizes > _MAX_ROW_WIDTH], strict=True
        ):
            ids = merge_bytes(content[start : start + size], self._ranks)
            out_ids[start : start + len(ids)] = ids
        is_filled = out_ids != self._no_token
        return to_list_array(sizes_to_offsets(is_filled)[offsets], out_ids[is_filled])

    def _merge_side_by_side(
        self,
        byte_ids: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        out_ids: np.ndarray,
    ) -> None:
        """Run a vectorized merge of the short pieces into `out_ids`, given the token id of every byte.

        Pieces with the same number of parts form the rows of a matrix, padded with a `_no_token` sentinel
        column. Each iteration merges one pair per row, then appends the pieces of the next smaller width.
        """
        max_width = min(_MAX_ROW_WIDTH, sizes.max(initial=0))
        row_starts = starts[:0]
        parts = np.empty((0, max_width + 1), np.int32)
        pair_ranks = np.empty((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_starts = starts[sizes == width]
            new_parts = np.pad(
                byte_ids[new_starts[:, None] + np.arange(width)],
                [(0, 0), (0, 1)],
                constant_values=self._no_token,
            )
            row_starts = np.concatenate([row_starts, new_starts])
            parts = np.vstack([parts, new_parts])
            pair_ranks = np.vstack(
                [pair_ranks, self._joined(new_parts[:, :-1], new_parts[:, 1:])]
            )

            merge_pos = pair_ranks.argmin(axis=1)
            merged_ids = pair_ranks[np.arange(len(merge_pos)), merge_pos]
            active = merged_ids != self._no_token
            out_ids[row_starts[~active, None] + np.arange(width)] = parts[~active, :-1]

            keep_mask = active[:, None] & (np.arange(width + 1) != merge_pos[:, None])
            row_starts = row_starts[active]
            merge_pos = merge_pos[active]
            merged_ids = merged_ids[active]
            parts = parts[keep_mask].reshape(len(merge_pos), width)
            pair_ranks = pair_ranks[keep_mask[:, :-1]].reshape(
                len(merge_pos), width - 1
            )
            rows = np.arange(len(merge_pos))
            parts[rows, merge_pos] = merged_ids
            # When merge_pos is 0, index -1 wraps around to the sentinel column.
            pair_ranks[rows, merge_pos - 1] = self._joined(
                parts[rows, merge_pos - 1], merged_ids
            )
            pair_ranks[rows, merge_pos] = self._joined(
                merged_ids, parts[rows, merge_pos + 1]
            )

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair of token ids, or `_no_token` if there is none."""
        indices = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return self._pair_ids[indices].reshape(left.shape)
