from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from insightmill.llm import blocks
from insightmill.llm.blocks import count_keys_globally, lookup_keys, stored, sum_by_key
from insightmill.llm.key_arrays import pack, unpack
from tests.support import make_df, explain_plan


def as_tuples(packed: bytes) -> list[tuple]:
    return list(map(tuple, unpack(bytes(packed)).T.tolist()))


@pytest.mark.parametrize(
    "fan_out, copies", [(256, 1), (3, 2)], ids=["direct", "three hops and two copies"]
)
def test_sums_counts_and_lookups_match_dict_reference(
    spark, tmp_path, monkeypatch, fan_out, copies
):
    def get_keys(block):
        return unpack(block["keys"])

    def get_doubled_keys(block):
        return unpack(block["keys"]) * 2

    monkeypatch.setattr(blocks, "FAN_OUT", fan_out)
    rng = np.random.default_rng(1)
    tmp_dir = str(tmp_path)
    num_shards = 25
    packed_blocks = [pack(rng.zipf(2.5, (2, size)) % 6) for size in (0, 1, *[200] * 10)]
    blocks_df = stored(
        make_df(spark, "block bigint, keys binary", enumerate(packed_blocks)),
        f"{tmp_dir}/given",
    )
    expected_counts = Counter(
        key for packed in packed_blocks for key in as_tuples(packed)
    )

    table = sum_by_key(
        blocks_df, num_shards, get_keys, f"{tmp_dir}/table", get_keys, width=2
    )
    expected_sums = {
        key: (key[0] * count, key[1] * count) for key, count in expected_counts.items()
    }
    rows = table.rows.collect()
    entries = [
        pair
        for row in rows
        for pair in zip(as_tuples(row["keys"]), as_tuples(row.sums), strict=True)
    ]
    assert sorted(entries) == sorted(expected_sums.items()) and len(rows) < num_shards

    counts_df = blocks_df.join(
        count_keys_globally(blocks_df, num_shards, get_keys, "counts", tmp_dir), "block"
    )
    result_df = counts_df.join(
        lookup_keys(
            blocks_df, replace(table, copies=copies), get_doubled_keys, "found", tmp_dir
        ),
        "block",
    )
    assert "Exchange" not in explain_plan(result_df)
    for row in result_df.collect():
        assert as_tuples(row.counts) == [
            (expected_counts[key],) for key in as_tuples(row["keys"])
        ]
        values = np.broadcast_to(
            unpack(bytes(row.found)), unpack(bytes(row["keys"])).shape
        )
        assert as_tuples(pack(values)) == [
            expected_sums.get((2 * a, 2 * b), (0, 0)) for a, b in as_tuples(row["keys"])
        ]
