"""Key arrays used within tasks: non-negative int64 matrices with one row per field and one column per key."""

from itertools import pairwise

import numpy as np
import zstandard

_ODD_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_MIN_HASH_BITS = 12


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of unsigned integers."""
    mixed = first * _ODD_MULTIPLIERS[0]
    mixed += second
    mixed ^= mixed >> 32
    mixed *= _ODD_MULTIPLIERS[1]
    mixed ^= mixed >> 29
    return mixed


def hashes_to_keys(*hashes: np.ndarray, bits: int = 63) -> np.ndarray:
    """Build keys whose fields are the top `bits` bits of 64-bit hashes."""
    return (np.stack(hashes) >> (64 - bits)).view(np.int64)


def pack_all(fields: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Compress the columns between consecutive offsets, delta-encoding ascending fields and splitting into byte planes."""
    header = [len(fields)]
    planes = []
    chunk_starts = offsets[offsets < fields.shape[1]]
    for field in fields:
        deltas = np.ediff1d(field, to_begin=field[:1])
        deltas[chunk_starts] = field[chunk_starts]
        is_ascending = bool(deltas.min(initial=0) >= 0)
        encoded = np.ascontiguousarray(deltas if is_ascending else field, "<i8")
        byte_width = -(-_max_bit_length(encoded) // 8)
        header += [is_ascending, byte_width]
        planes += [
            encoded.view(np.uint8)[byte_index::8].copy().data
            for byte_index in range(byte_width)
        ]

    compressor = zstandard.ZstdCompressor(compression_params=_compression_params())
    packed = []
    for start, stop in pairwise(offsets.tolist()):
        stream = compressor.compressobj(size=(stop - start) * len(planes))
        compressed_parts = []
        for plane in planes:
            compressed_parts += [
                stream.compress(plane[start:stop]),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
        packed.append(
            b"".join(
                [
                    (stop - start).to_bytes(4),
                    bytes(header),
                    *compressed_parts,
                    stream.flush(),
                ]
            )
        )
    return packed


def packed_offsets(packed: list[bytes]) -> np.ndarray:
    """Return the column offsets of the packed matrices when concatenated."""
    return np.cumsum([0, *(int.from_bytes(chunk[:4]) for chunk in packed)])


def unpack_all(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Unpack and concatenate matrices, zero-filling missing fields, and return the result with its column offsets."""
    offsets = packed_offsets(packed)
    field_count = max(chunk[4] for chunk in packed)
    fields = np.zeros((field_count, offsets[-1]), "<i8")
    decompressor = zstandard.ZstdDecompressor()
    byte_view = fields.view(np.uint8).reshape(field_count, offsets[-1], 8)
    for chunk, (start, stop) in zip(packed, pairwise(offsets.tolist()), strict=True):
        header = chunk[5 : 5 + 2 * chunk[4]]
        payload = decompressor.decompress(memoryview(chunk)[5 + 2 * chunk[4] :])
        planes = iter(
            np.frombuffer(payload, np.uint8).reshape(sum(header[1::2]), stop - start)
        )
        for field_index, (is_ascending, byte_width) in enumerate(
            zip(header[::2], header[1::2], strict=True)
        ):
            for byte_index in range(byte_width):
                byte_view[field_index, start:stop, byte_index] = next(planes)
            if is_ascending:
                fields[field_index, start:stop].cumsum(
                    out=fields[field_index, start:stop]
                )
    return fields, offsets


def pack(fields: np.ndarray) -> bytes:
    """Serialize and compress a whole matrix."""
    return pack_all(fields, np.array([0, fields.shape[1]]))[0]


def unpack(packed: bytes) -> np.ndarray:
    """Deserialize a matrix produced by `pack`."""
    return unpack_all([packed])[0]


class ShardedKeys:
    """Deduplicated keys, hash-partitioned and ordered by shard.

    Shard `shards[i]` gets `keys[:, bounds[i]:bounds[i + 1]]`. For speed, duplicates are grouped by a
    truncated hash, so a duplicate may occasionally remain. The output order is deterministic.
    """

    def __init__(self, keys: np.ndarray, shard_count: int):
        hashes = _hash_keys(keys, 0)

        # Sorting integers packed from shard, first field, hash bits and position is much faster than an argsort.
        position_bits = keys.shape[1].bit_length()
        field_bits = _max_bit_length(keys[0])
        free_bits = 64 - position_bits - shard_count.bit_length()
        prefix_bits = min(field_bits, free_bits - _MIN_HASH_BITS * (len(keys) > 1))
        sort_keys = (hashes >> 32) * shard_count >> 32
        sort_keys <<= prefix_bits
        sort_keys |= keys[0].view(np.uint64) >> (field_bits - prefix_bits)
        sort_keys <<= free_bits - prefix_bits
        sort_keys |= hashes & (2 ** (free_bits - prefix_bits) - 1)
        sort_keys <<= position_bits
        sort_keys |= np.arange(len(sort_keys), dtype=np.uint64)
        sort_keys.sort()

        self._given = keys
        self._order = sort_keys.view(np.int64) & (2**position_bits - 1)
        self._is_first = _differs_from_previous(hashes.take(self._order, mode="clip"))
        self._starts = np.flatnonzero(self._is_first)
        shard_lower_bounds = np.arange(shard_count + 1, dtype=np.uint64) << (
            free_bits + position_bits
        )
        shard_offsets = np.searchsorted(
            self._starts, np.searchsorted(sort_keys, shard_lower_bounds)
        )
        self.shards = np.flatnonzero(np.diff(shard_offsets)).tolist()
        self.bounds = np.unique(shard_offsets)

    @property
    def keys(self) -> np.ndarray:
        """The deduplicated keys, in shard order."""
        return self._given.take(self._order[self._is_first], axis=1, mode="clip")

    def counts(self) -> np.ndarray:
        """Return the number of input keys merged into each entry of `keys`."""
        return np.diff(self._starts, append=len(self._order))[None]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the values of the input keys for each entry of `keys`."""
        return np.add.reduceat(values.take(self._order, axis=1), self._starts, axis=1)

    def restored(self, values: np.ndarray) -> np.ndarray:
        """Expand values aligned with `keys` to one per input key, in the original order."""
        restored = np.empty((len(values), len(self._order)), np.int64)
        group_indices = self._is_first.cumsum() - 1
        for field, sharded_field in zip(restored, values, strict=True):
            field[self._order] = sharded_field.take(group_indices)
        return restored


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the index of each input key among them."""
    order = _radix_argsort(keys)
    sorted_keys = keys.take(order, axis=1, mode="clip")
    is_first = np.logical_or.reduce(
        [_differs_from_previous(field) for field in sorted_keys]
    )
    inverse_indices = np.empty_like(order)
    inverse_indices[order] = is_first.cumsum() - 1
    return sorted_keys.compress(is_first, axis=1), inverse_indices


def totals(
    values: np.ndarray, group_indices: np.ndarray, group_count: int
) -> np.ndarray:
    """Sum the values by group index, using exact integer arithmetic."""
    sums = np.zeros((len(values), group_count), np.int64)
    for field_sums, field in zip(sums, values, strict=True):
        np.add.at(field_sums, group_indices, field)
    return sums


def lookup_values(
    query_keys: np.ndarray, keys: np.ndarray, values: np.ndarray, seed: int = 1
) -> np.ndarray:
    """Return the values for `query_keys`, or zeros where missing. `keys` must be distinct and non-empty.

    Query keys are probed in a hash table and then compared in full. Keys displaced by a collision are
    rehashed into a smaller table with the next `seed`, and the unmatched query keys are retried against it.
    """
    slot_bits = keys.shape[1].bit_length() + 1
    key_indices = np.arange(keys.shape[1], dtype=np.int32)
    slots, query_slots = (
        (_hash_keys(key_array, seed) >> (64 - slot_bits)).view(np.int64)
        for key_array in (keys, query_keys)
    )
    hash_table = np.zeros(2**slot_bits, np.int32)
    hash_table[slots] = key_indices
    displaced = np.flatnonzero(hash_table.take(slots, mode="clip") != key_indices)
    candidates = hash_table.take(query_slots, mode="clip").astype(np.int64)
    mismatches = [
        field.take(candidates, mode="clip") != query_field
        for field, query_field in zip(keys, query_keys, strict=True)
    ]
    result = values.take(candidates, axis=1, mode="clip")
    unmatched = np.flatnonzero(np.logical_or.reduce(mismatches))
    if len(unmatched) and len(displaced):
        retry_args = (
            query_keys.take(unmatched, axis=1),
            keys.take(displaced, axis=1),
            values.take(displaced, axis=1),
        )
        result[:, unmatched] = lookup_values(*retry_args, seed + 1)
    else:
        result[:, unmatched] = 0
    return result


def _hash_keys(keys: np.ndarray, seed: int) -> np.ndarray:
    multiplier = _ODD_MULTIPLIERS[0] + np.uint64(2 * seed)
    hashes = keys[0].view(np.uint64) * multiplier
    for field in keys[1:]:
        hashes += field.view(np.uint64)
        hashes *= multiplier
    hashes ^= hashes >> 32
    hashes *= _ODD_MULTIPLIERS[1]
    return hashes


def _radix_argsort(keys: np.ndarray) -> np.ndarray:
    """Radix-argsort keys using the widest digit that fits in an int64 with a position, so each pass is a plain integer sort."""
    positions = np.arange(keys.shape[1])
    position_bits = keys.shape[1].bit_length()
    digits = []
    digit_bits = 63 - position_bits
    total_bits = 0
    for field in keys[::-1]:
        field_bits = _max_bit_length(field)
        consumed_bits = 0
        while consumed_bits < field_bits:
            shift = total_bits % digit_bits
            part_bits = min(field_bits - consumed_bits, digit_bits - shift)
            part = field >> consumed_bits & (2**part_bits - 1)
            digits.append(digits.pop() | part << shift if shift else part)
            consumed_bits = consumed_bits + part_bits
            total_bits = total_bits + part_bits
    order = positions
    for digit in digits:
        sort_keys = digit.take(order, mode="clip") << position_bits | positions
        sort_keys.sort()
        order = order.take(sort_keys & (2**position_bits - 1), mode="clip")
    return order


def _compression_params() -> zstandard.ZstdCompressionParameters:
    """Return zstd settings with minimal match finding, since byte planes have skewed values but few repeated sequences."""
    return zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, window_log=17, hash_log=6, min_match=7
    )


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs
