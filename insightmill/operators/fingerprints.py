"""Per-key checksums of content that spans multiple rows."""

import hashlib
from collections.abc import Callable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    octet_length,
    when,
    xxhash64,
    zeroifnull,
)

from insightmill.functions.text import quoted
from insightmill.operators.execution import sized
from insightmill.operators.keyed import split_by_keys

POSITIONS_PER_BLOCK = 256
MAX_JOINED_BYTES = 16 * 2**20
BYTES_PER_TASK = 32 * 2**20

_BYTES_PER_PART = 64
_DIGEST_SCHEMA = "key string, part_count bigint, byte_count bigint, csum string"
_DIGESTS_PER_BATCH = 10_000


def fingerprint(
    parts_df: DataFrame,
    key: str,
    order: str,
    content_col: str,
    max_in_memory_bytes: int = MAX_JOINED_BYTES,
) -> DataFrame:
    """Compute the hex MD5 of each key's parts, concatenated in ascending `order` with no separator.

    `order` is an integer column that identifies a part within its key, and `content_col` is string or binary.
    Duplicate rows count once, and nulls add no bytes. Returns the key, `part_count`, `byte_count` and `csum`.

    Each key's size is measured first. Keys up to `max_in_memory_bytes` are concatenated and hashed by a single
    ordered aggregate, in one shuffle. Only larger keys, if there are any, are streamed through Python.
    The sizes also determine the partition count, so that the data per task does not grow with the table.
    """
    rows = parts_df.select(
        col(quoted(key)).cast("string").alias("key"),
        col(quoted(order)).alias("position"),
        col(quoted(content_col)).cast("string").alias("content"),
    )
    content_bytes = F.sum(zeroifnull(octet_length("content")) + _BYTES_PER_PART).alias(
        "weight"
    )
    key_bytes = (count("*") * zeroifnull(octet_length("key"))).alias("key_bytes")
    is_oversized = col("weight") > max_in_memory_bytes
    total_bytes = col("weight") + col("key_bytes")
    key_sizes = sized(
        rows.groupBy("key").agg(content_bytes, key_bytes),
        zeroifnull(F.sum(when(~is_oversized, total_bytes))).alias("joined"),
        zeroifnull(F.sum(when(is_oversized, total_bytes))).alias("streamed"),
    )
    in_memory_bytes = key_sizes.metrics["joined"]
    streamed_bytes = key_sizes.metrics["streamed"]
    if streamed_bytes:
        large_df, small_df = split_by_keys(
            rows, sized(key_sizes.rows.where(is_oversized)), "key"
        )
        digests_df = _compute_digests_in_memory(small_df, in_memory_bytes).union(
            _compute_digests_streaming(large_df, streamed_bytes)
        )
    else:
        digests_df = _compute_digests_in_memory(rows, in_memory_bytes)
    return digests_df.select(
        col("key").cast(parts_df.schema[key].dataType).alias(key),
        "part_count",
        "byte_count",
        "csum",
    )


def _dealt(rows: DataFrame, byte_count: int, *keys: str) -> DataFrame:
    """Repartition by `keys`, targeting `BYTES_PER_TASK`. Spark coalesces aggregate partitions but never splits them."""
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        byte_count // BYTES_PER_TASK + 1,
    )
    return rows.repartition(num_partitions, *keys)


def _compute_digests_in_memory(rows: DataFrame, byte_count: int) -> DataFrame:
    concat_expr = "coalesce(listagg(binary(content)) WITHIN GROUP (ORDER BY position, content), X'')"
    agg_exprs = (
        "count(*) AS part_count",
        f"bigint(length({concat_expr})) AS byte_count",
        f"md5({concat_expr}) AS csum",
    )
    return (
        _dealt(rows, byte_count, "key")
        .distinct()
        .groupBy("key")
        .agg(*map(expr, agg_exprs))
    )


def _compute_digests_streaming(rows: DataFrame, byte_count: int) -> DataFrame:
    """Deduplicate and concatenate parts in blocks of adjacent positions, so even one huge key is spread over tasks.

    MD5 cannot be parallelized, so each key's blocks are then fed sequentially into one incremental hash.
    """
    bucketed_df = rows.withColumn("block", expr(f"position DIV {POSITIONS_PER_BLOCK}"))
    blocks_df = (
        _dealt(bucketed_df, byte_count, "key", "block")
        .groupBy("key", "block")
        .agg(
            expr("sort_array(collect_set(struct(position, content))).content AS parts")
        )
        .selectExpr(
            "key",
            "block",
            "size(parts) AS part_count",
            "CAST(concat_ws('', parts) AS binary) AS content",
        )
    )
    sorted_df = (
        _dealt(blocks_df, byte_count, "key")
        .sortWithinPartitions("key", "block")
        .drop("block")
    )
    return sorted_df.mapInArrow(_make_block_hasher(), _DIGEST_SCHEMA)


def _make_block_hasher() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build the `mapInArrow` function. Closures are pickled by value, so executors do not need this package."""
    schema = pa.schema(
        {
            "key": pa.string(),
            "part_count": pa.int64(),
            "byte_count": pa.int64(),
            "csum": pa.string(),
        }
    )

    def compute_digest(key: str | None, blocks: Iterator[list]) -> dict:
        hasher = hashlib.md5(usedforsecurity=False)
        part_count = 0
        byte_count = 0
        for _, block_part_count, content in blocks:
            hasher.update(content)
            part_count += block_part_count
            byte_count += len(content)
        return {
            "key": key,
            "part_count": part_count,
            "byte_count": byte_count,
            "csum": hasher.hexdigest(),
        }

    def hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            [cell.as_py() for cell in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        digests = (
            compute_digest(key, group) for key, group in groupby(blocks, itemgetter(0))
        )
        for chunk in batched(digests, _DIGESTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), schema)

    return hash_blocks


def set_fingerprint(rows: DataFrame, key: str) -> DataFrame:
    """Compute an order-independent checksum (`csum`) of each key's distinct rows.

    It sums row hashes, so unlike `fingerprint` it is fully parallelizable, and only the hashes are
    shuffled. It detects accidental changes but is not cryptographically secure.
    """
    columns = [quoted(name) for name in rows.columns]
    # xxhash64 skips nulls, so without the null flags (null, 1) would collide with (1, null).
    row_hash = xxhash64(*columns, *map(isnull, columns))
    hashes_df = rows.select(quoted(key), row_hash.alias("_hash")).distinct()
    return hashes_df.groupBy(quoted(key)).agg(
        expr("concat(count(*), ':', sum(CAST(_hash AS decimal(28, 0)))) AS csum")
    )
