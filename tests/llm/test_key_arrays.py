from collections import Counter
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from insightmill.llm.key_arrays import (
    ShardedKeys,
    distinct,
    pack,
    unpack,
    lookup_values,
)


def matrices(width: int, largest: int = 2**63 - 1, min_size: int = 0):
    elements = st.integers(0, 3) | st.integers(0, largest) | st.just(largest)
    keys = st.lists(st.tuples(*[elements] * width), min_size=min_size, max_size=40)
    return keys.map(
        lambda rows: np.ascontiguousarray(np.array(rows, np.int64).reshape(-1, width).T)
    )


def as_tuples(keys: np.ndarray) -> list[tuple]:
    return list(map(tuple, keys.T.tolist()))


ANY_KEYS = st.integers(1, 4).flatmap(matrices)


@settings(deadline=None)
@given(ANY_KEYS)
def test_pack_unpack_round_trip(keys):
    for matrix in (keys, np.sort(keys), keys[:, ::2]):
        assert np.array_equal(unpack(pack(matrix)), matrix)


@settings(deadline=None)
@given(ANY_KEYS)
def test_distinct_keys_are_sorted_and_complete(keys):
    unique_keys, inverse = distinct(keys)
    assert as_tuples(unique_keys) == sorted(set(as_tuples(keys)))
    assert np.array_equal(unique_keys[:, inverse], keys)


@settings(deadline=None)
@given(ANY_KEYS, st.sampled_from([1, 3, 256, 100_000]))
def test_sharding_preserves_counts_and_assigns_each_key_to_one_shard(keys, num_shards):
    sharded = ShardedKeys(keys, num_shards)
    key_counts = Counter()
    for key, count in zip(as_tuples(sharded.keys), sharded.counts()[0], strict=True):
        key_counts[key] += count
    assert key_counts == Counter(as_tuples(keys))
    assert np.array_equal(sharded.restored(sharded.keys), keys)
    assert np.array_equal(sharded.sums(np.ones_like(keys[:1])), sharded.counts())
    for shard, (start, stop) in zip(
        sharded.shards, pairwise(sharded.bounds), strict=True
    ):
        assert ShardedKeys(
            np.ascontiguousarray(sharded.keys[:, start:stop]), num_shards
        ).shards == [shard]


def test_sharding_deduplicates_hot_key_and_spreads_hot_prefix():
    suffixes = np.concatenate([np.zeros(50_000, np.int64), np.arange(50_000)])
    sharded = ShardedKeys(np.stack([np.full_like(suffixes, 7), suffixes]), 10)
    assert sharded.keys.shape[1] == 50_000 and np.diff(sharded.bounds).max() < 5_500


@settings(deadline=None)
@given(matrices(3, 2**40, min_size=1), matrices(3, 2**40))
def test_lookup_returns_value_or_zero_if_missing(known_keys, other_keys):
    keys = distinct(known_keys)[0]
    query_keys = np.hstack([other_keys, known_keys])
    value_by_key = {key: value for value, key in enumerate(as_tuples(keys), 1)}
    actual = lookup_values(query_keys, keys, np.array([list(value_by_key.values())]))
    assert actual[0].tolist() == [
        value_by_key.get(key, 0) for key in as_tuples(query_keys)
    ]


def test_lookup_handles_hash_collisions():
    keys = np.stack(np.divmod(np.arange(200_000), 1_000))
    known_keys = np.ascontiguousarray(keys[:, ::2])
    values = np.arange(1, 200_001)
    assert np.array_equal(
        lookup_values(keys, known_keys, values[None, ::2])[0], values * (values % 2)
    )
