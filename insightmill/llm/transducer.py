"""A minimal acyclic finite-state transducer (FST) that maps each byte string in a sorted set to its ordinal.

Keys share both prefixes and suffixes, so the FST is far smaller than a lookup table. It is built
in one pass as in Daciuk et al., "Incremental Construction of Minimal Acyclic Finite-State Automata" (2000).
An arc's output is the number of keys skipped by following it, so the outputs along a path sum to the ordinal.
"""

from collections.abc import Iterable
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from insightmill.llm.arrow_batches import to_bytes_and_offsets, from_bytes, to_bytes

NOT_FOUND = -1


class Transducer(NamedTuple):
    """An FST stored as parallel arrays of arcs, sorted by `labels` (256 * source state + input byte).

    The start state has the highest id. `accepts` indicates whether the arc's target is a final state.
    """

    labels: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray
    accepts: np.ndarray

    @classmethod
    def build(cls, keys: Iterable[bytes]) -> "Transducer":
        """Build a transducer from non-empty keys in strictly ascending order."""
        state_ids: dict[tuple, int] = {}
        key_counts, is_final, arcs = [], [], []
        # Unfrozen states along the previous key, which may still gain arcs. Each is [is_final, *arcs].
        path, prev_key = [[False]], b""

        def register_state(state: list) -> int:
            if (state_id := state_ids.setdefault(tuple(state), len(state_ids))) == len(
                key_counts
            ):
                key_count = int(state[0])
                for byte, target in state[1:]:
                    arcs.append(
                        (state_id << 8 | byte, target, key_count, is_final[target])
                    )
                    key_count += key_counts[target]
                key_counts.append(key_count)
                is_final.append(state[0])
            return state_id

        def freeze_suffix(prefix_len: int) -> None:
            for byte in reversed(prev_key[prefix_len:]):
                target = register_state(path.pop())
                path[-1].append((byte, target))

        for key in keys:
            if key <= prev_key:
                raise ValueError(f"{key!r} does not come after {prev_key!r}")
            common_prefix_len = len(commonprefix([prev_key, key]))
            freeze_suffix(common_prefix_len)
            path += [[False] for _ in key[common_prefix_len:]]
            path[-1][0], prev_key = True, key
        freeze_suffix(0)
        register_state(path.pop())
        columns = np.array(arcs, np.int64).reshape(-1, 4).T
        return cls(
            columns[0].copy(),
            columns[1].astype(np.int32),
            columns[2].astype(np.int32),
            columns[3].astype(bool),
        )

    @classmethod
    def load(cls, serialized: bytes) -> "Transducer":
        """Deserialize a transducer from the output of `dump`."""
        return cls(
            *(
                column.to_numpy(zero_copy_only=False)
                for column in from_bytes(serialized).columns
            )
        )

    def dump(self) -> bytes:
        """Serialize the transducer to bytes."""
        return to_bytes(pa.record_batch(self._asdict()))

    def ordinals(self, keys: pa.Array) -> np.ndarray:
        """Return each key's ordinal, or `NOT_FOUND`. The lookup is vectorized across keys, one byte per step."""
        data, offsets = to_bytes_and_offsets(keys)
        result = np.full(len(keys), NOT_FOUND)
        if not len(self.labels):
            return result
        key_idx = np.flatnonzero(np.diff(offsets))
        pos = offsets[key_idx]
        state = np.full(len(key_idx), self.labels[-1] >> 8)
        total = np.zeros(len(key_idx), np.int64)
        while len(key_idx):
            label = state << 8 | data[pos]
            arc = np.minimum(self.labels.searchsorted(label), len(self.labels) - 1)
            has_arc = self.labels[arc] == label
            is_last_byte = pos + 1 == offsets[key_idx + 1]
            total += self.outputs[arc]
            accepted = has_arc & is_last_byte & self.accepts[arc]
            active = np.flatnonzero(has_arc & ~is_last_byte)
            result[key_idx[accepted]] = total[accepted]
            key_idx = key_idx[active]
            pos = pos[active] + 1
            total = total[active]
            state = self.targets[arc[active]].astype(np.int64)
        return result
