"""Distributed aggregations and lookups for operators that have one key per word of the corpus.

One row per key would make a shuffle several times as large as the corpus. Instead, documents are stored
in *blocks* of a few megabytes, one row each, and a block sends each *shard* of the key space one row
of packed keys. Spark groups those requests by shard and the replies by block.

Keys are hash-partitioned on the whole key and deduplicated within each block before they are sent, so
hot keys, hot prefixes and large groups of duplicates do not cause skew. The number of shards grows
with the data, so each task holds a bounded number of keys at any scale, and nothing is broadcast.

If every block wrote to every shard, the row count would be quadratic in the corpus size. Beyond
`FAN_OUT` shards, keys are therefore shuffled in stages: first to a *relay*, a block that collects a range
of shards from many blocks, and from there to a narrower range. Three stages reach 16 million shards.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from insightmill.llm.arrow_batches import iter_bounded_slices, freeze_gc_objects
from insightmill.llm.buckets import BucketedFolder
from insightmill.llm.documents import get_shuffle_partitions
from insightmill.llm.key_arrays import (
    ShardedKeys,
    distinct,
    pack,
    pack_all,
    packed_offsets,
    totals,
    unpack,
    unpack_all,
    lookup_values,
)
from insightmill.operators.execution import Sized, sized, written
from insightmill.sources import files

BLOCK_BYTES = 4 * 2**20
SHARD_KEYS = 1_000_000
FAN_OUT = 256
_MIN_KEYS_PER_SHARD = 20_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SHARD_SCHEMA = "block bigint, keys binary, sums binary"
_MESSAGE_SCHEMA = "block bigint, shard bigint, parcel binary"

# A single block row, keyed by column name.
Block = dict[str, Any]
KeyExtractor = Callable[[Block], np.ndarray]


@dataclass(frozen=True)
class KeyTable:
    """A sharded key-value table with schema `SHARD_SCHEMA`. Each shard is one row, and so also a block.

    When lookups far outnumber the table's keys, `copies` replicates each shard to spread the requests.
    """

    rows: DataFrame
    shards: int
    copies: int = 1


class _ShuffleStage(NamedTuple):
    """A stage that partitions the blocks' keys into `ranges` key ranges. In the last stage these are the shards."""

    blocks: DataFrame
    ranges: int
    keys_of: KeyExtractor


def choose_shard_count(spark: SparkSession, key_count: int) -> int:
    """Return enough shards to bound their size, and at least one per core unless that makes them too small."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, key_count // _MIN_KEYS_PER_SHARD
    )
    return max(1, parallelism, math.ceil(key_count / SHARD_KEYS))


@contextmanager
def work_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch path in the shared folder and delete its contents on exit."""
    path = files.scratch_path(spark, "work")
    try:
        yield path
    finally:
        files.discard(spark, path)


def materialize_with_size(rows: DataFrame, folder: str) -> Sized:
    """Write unbucketed rows under a work folder and read them back with their size."""
    return sized(rows, store=partial(written, path=files.allocate_path(folder, "rows")))


def stored(rows: DataFrame, path: str, key: str = "block") -> DataFrame:
    """Write rows to a new folder bucketed by `key` and read them back, truncating lineage and freeing shuffle files."""
    spark = rows.sparkSession
    folder = BucketedFolder(
        spark,
        path,
        rows.schema.toNullable().toDDL(),
        key,
        get_shuffle_partitions(spark),
    )
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        folder.append(rows)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_cleanup)
    return folder.read()


def group_into_blocks(
    rows: DataFrame,
    size_column: str,
    columns: str,
    build_block: Callable[[pa.RecordBatch], Block],
) -> DataFrame:
    """Group adjacent rows into blocks by the size of `size_column`; `build_block` computes each block's `columns`.

    Block ids are nondeterministic, so materialize the result with `stored` before using it.
    """
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_slices(batches, size_column, BLOCK_BYTES):
            yield pa.RecordBatch.from_pylist([build_block(batch)], schema)

    return rows.mapInArrow(build_blocks, columns).select(
        monotonically_increasing_id().alias("block"), "*"
    )


def map_blocks(
    blocks: DataFrame, columns: str, function: Callable[[Block], pa.RecordBatch]
) -> DataFrame:
    """Apply `function` to each block and return the resulting rows."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_gc_objects()
        for batch in batches:
            for row_index in range(batch.num_rows):
                yield function(batch.slice(row_index, 1).to_pylist()[0])

    return blocks.mapInArrow(apply, columns)


def sum_by_key(
    blocks: DataFrame,
    shards: int,
    key_fn: KeyExtractor,
    path: str,
    values: KeyExtractor | None = None,
    width: int = 1,
) -> KeyTable:
    """Sum the `width` fields of `values` per key, or count keys if it is None, into a table in the new folder `path`."""

    def aggregate_shard(messages: pa.Table) -> pa.Table:
        entries, _ = _unpack_messages(messages)
        keys, inverse = distinct(entries[:-width])
        sums = totals(entries[-width:], inverse, keys.shape[1])
        return pa.table(
            {"block": messages["shard"][:1], "keys": [pack(keys)], "sums": [pack(sums)]}
        )

    with work_folder(blocks.sparkSession) as relay_folder:
        _, requests = _route_to_shards(
            blocks, shards, key_fn, values, width, relay_folder
        )
        return KeyTable(
            stored(
                requests.groupBy("shard").applyInArrow(aggregate_shard, SHARD_SCHEMA),
                path,
            ),
            shards,
        )


def lookup_keys(
    blocks: DataFrame, table: KeyTable, key_fn: KeyExtractor, name: str, folder: str
) -> DataFrame:
    """Return `(block, <name>)` with the table's values for each block's keys, packed in the same order.

    Missing keys get zeros. The result is stored under the work `folder` and joins with stored blocks
    without a shuffle.
    """

    def lookup_in_shard(messages: pa.Table, shard: pa.Table) -> pa.Table:
        if not messages.num_rows or not shard.num_rows:
            return messages.select(range(3)).slice(0, 0)
        requested_keys, offsets = _unpack_messages(messages)
        keys, sums = (unpack(shard[column][0].as_py()) for column in ("keys", "sums"))
        return _build_replies(
            messages, lookup_values(requested_keys, keys, sums), offsets
        )

    with work_folder(blocks.sparkSession) as relay_folder:
        stages, requests = _route_to_shards(
            blocks, table.shards, key_fn, None, 0, relay_folder, table.copies
        )
        shards, group_columns = table.rows.toDF("shard", "keys", "sums"), ["shard"]
        if table.copies > 1:
            requests = requests.withColumn(
                "copy", expr(f"pmod(hash(block), {table.copies})")
            )
            shards = shards.withColumn(
                "copy", expr(f"explode(sequence(0, {table.copies - 1}))")
            )
            group_columns.append("copy")
        replies = (
            requests.groupBy(*group_columns)
            .cogroup(shards.groupBy(*group_columns))
            .applyInArrow(lookup_in_shard, _MESSAGE_SCHEMA)
        )
        return _route_replies(stages, replies, name, folder)


def exact_counts(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the total count for each of a shard's keys, in input order."""
    unique_keys, inverse = distinct(keys)
    return totals(counts[None], inverse, unique_keys.shape[1])[0, inverse]


def count_keys_globally(
    blocks: DataFrame,
    shards: int,
    key_fn: KeyExtractor,
    name: str,
    folder: str,
    count: Callable[[np.ndarray, np.ndarray], np.ndarray] = exact_counts,
) -> DataFrame:
    """Return each key's frequency across all blocks, in the same format as `lookup_keys`.

    `count` computes the frequencies from the keys a shard receives and their per-block counts.
    """

    def count_in_shard(messages: pa.Table) -> pa.Table:
        entries, offsets = _unpack_messages(messages)
        return _build_replies(messages, count(entries[:-1], entries[-1])[None], offsets)

    with work_folder(blocks.sparkSession) as relay_folder:
        stages, requests = _route_to_shards(
            blocks, shards, key_fn, None, 1, relay_folder
        )
        replies = requests.groupBy("shard").applyInArrow(
            count_in_shard, _MESSAGE_SCHEMA
        )
        return _route_replies(stages, replies, name, folder)


def _route_to_shards(
    blocks: DataFrame,
    shards: int,
    key_fn: KeyExtractor,
    values: KeyExtractor | None,
    width: int,
    folder: str,
    copies: int = 1,
) -> tuple[list[_ShuffleStage], DataFrame]:
    """Route keys to their shards with `width` values each, and return the shuffle stages and final messages."""
    stage_count = math.ceil(math.log2(shards) / math.log2(FAN_OUT))
    stages = []
    for stage_number in range(1, stage_count):
        stages.append(
            _ShuffleStage(
                blocks, math.ceil(shards ** (stage_number / stage_count)), key_fn
            )
        )
        relay_key = pmod(
            xxhash64("block"), lit(math.ceil(shards * copies / stages[-1].ranges))
        )
        grouped = _build_messages(stages[-1], values, width).groupBy("shard", relay_key)
        relays = grouped.agg(
            expr("collect_list(struct(block, shard, parcel)) AS parcels")
        )
        relay_blocks = relays.select(
            monotonically_increasing_id().alias("block"), "parcels"
        )
        blocks = stored(relay_blocks, files.allocate_path(folder, "relays"))
        key_fn = partial(_unpack_relayed_fields, slice(-width or None))
        values = partial(_unpack_relayed_fields, slice(-width, None))
    stages.append(_ShuffleStage(blocks, shards, key_fn))
    return stages, _build_messages(stages[-1], values, width)


def _build_messages(
    stage: _ShuffleStage, values: KeyExtractor | None, width: int
) -> DataFrame:
    blocks, range_count, key_fn = stage

    def partition_block(block: Block) -> pa.RecordBatch:
        sharded = ShardedKeys(key_fn(block), range_count)
        fields = sharded.keys
        if width:
            fields = np.vstack(
                [fields, sharded.sums(values(block)) if values else sharded.counts()]
            )
        return pa.record_batch(
            {
                "block": pa.array([block["block"]] * len(sharded.shards), pa.int64()),
                "shard": pa.array(sharded.shards, pa.int64()),
                "parcel": pa.array(pack_all(fields, sharded.bounds), pa.binary()),
            }
        )

    return map_blocks(blocks, _MESSAGE_SCHEMA, partition_block)


def _route_replies(
    stages: list[_ShuffleStage], replies: DataFrame, name: str, folder: str
) -> DataFrame:
    """Route replies back through the shuffle stages and store the result."""

    def forward_replies(relay: Block, values: np.ndarray) -> pa.Table:
        messages = pa.Table.from_pylist(relay["parcels"])
        return _build_replies(
            messages, values, packed_offsets(messages["parcel"].to_pylist())
        )

    def build_result(block: Block, values: np.ndarray) -> pa.Table:
        return pa.table({"block": [block["block"]], name: [pack(values)]})

    for stage in reversed(stages[1:]):
        replies = _resolve_replies(stage, replies, forward_replies, _MESSAGE_SCHEMA)
    return stored(
        _resolve_replies(
            stages[0], replies, build_result, f"block bigint, {name} binary"
        ),
        f"{folder}/{name}",
    ).hint("merge")


def _resolve_replies(
    stage: _ShuffleStage,
    replies: DataFrame,
    handler: Callable[[Block, np.ndarray], pa.Table],
    columns: str,
) -> DataFrame:
    """Align reply values with each block's keys and pass them to `handler`.

    Replies omit the keys, so each block partitions its keys again and matches the values by position.
    """
    blocks, range_count, key_fn = stage

    def resolve_block(block_row: pa.Table, messages: pa.Table) -> pa.Table:
        (block,) = block_row.to_pylist()
        sharded = ShardedKeys(key_fn(block), range_count)
        # Empty shards send no reply.
        has_reply = np.repeat(
            np.isin(sharded.shards, messages["shard"].to_numpy()),
            np.diff(sharded.bounds),
        )
        values = (
            _unpack_messages(messages.sort_by("shard"))[0]
            if messages.num_rows
            else np.zeros((1, 0), np.int64)
        )
        if not has_reply.all():
            received = values
            values = np.zeros((len(values), len(has_reply)), np.int64)
            values[:, has_reply] = received
        return handler(block, sharded.restored(values))

    # Re-alias the columns to avoid ambiguous references: the requests derive from the same DataFrame.
    grouped_blocks = blocks.toDF(*blocks.columns).groupBy("block")
    return grouped_blocks.cogroup(replies.groupBy("block")).applyInArrow(
        resolve_block, columns
    )


def _unpack_relayed_fields(fields: slice, relay: Block) -> np.ndarray:
    return unpack_all([entry["parcel"] for entry in relay["parcels"]])[0][fields]


def _build_replies(
    requests: pa.Table, values: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return requests.select(["block", "shard"]).append_column(
        "parcel", pa.array(pack_all(values, offsets))
    )


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return unpack_all(messages["parcel"].to_pylist())
