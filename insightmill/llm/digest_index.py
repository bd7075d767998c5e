"""Exact deduplication against a persistent index of text digests, using only built-in Spark functions.

The index is bucketed and sorted by digest. Each batch is reduced to one row per digest and sort-merge
anti-joined with the index, and the new digests are appended. Neither the index nor any text is shuffled.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, regexp_replace, sha2, unhex, xxhash64

from insightmill.llm.buckets import BucketedFolder
from insightmill.llm.documents import (
    WHITE_SPACE,
    select_id_and_text,
    filter_by_decisions,
    get_shuffle_partitions,
)
from insightmill.operators.execution import sized, written
from insightmill.operators.joins import join_many_to_one
from insightmill.sources import files

_LAYOUT_FILE = "layout.json"


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 digest of `text` after collapsing each run of whitespace to one space."""
    # Skip single spaces: they are already normalised and are by far the most common case.
    normalised = regexp_replace(text, rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]", " ")
    return unhex(sha2(normalised, 256))


class DigestIndex:
    """A persistent index of `(digest, keep_id)` for every distinct text seen. Only one job may write at a time.

    `buckets` is fixed when the folder is first used and defaults to the session's shuffle partition count.
    Choose about one bucket per ten million distinct texts that the index is expected to hold.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        layout_path = f"{path}/{_LAYOUT_FILE}"
        if _LAYOUT_FILE not in files.list_names(spark, path):
            temp_path = files.allocate_path(path, "_layout")
            files.write_new(
                spark,
                temp_path,
                json.dumps(
                    {"buckets": buckets or get_shuffle_partitions(spark)}
                ).encode(),
            )
            files.rename(spark, temp_path, layout_path)
        stored_buckets = json.loads(files.read_bytes(spark, layout_path))["buckets"]
        if buckets not in (None, stored_buckets):
            raise ValueError(
                f"the index at {path} has {stored_buckets} buckets, not {buckets}"
            )
        self._folder = BucketedFolder(
            spark,
            f"{path}/digests",
            "digest binary, keep_id bigint",
            "digest",
            stored_buckets,
        )

    def entries(self) -> DataFrame:
        """Return a snapshot of the index."""
        return self._folder.read()

    def unseen(self, candidates: DataFrame) -> DataFrame:
        """Return the `(digest, keep_id)` rows whose digest is not in the index, partitioned to match its buckets."""
        return self._by_bucket(candidates).join(
            self.entries().hint("merge"), "digest", "left_anti"
        )

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return `(doc_id, text_hash, digest, keep_id, kept)` for each of its rows.

        Among duplicates, the document already in the index is kept, or else the batch's smallest
        `doc_id`. A null id is kept only if no other id has the same text. Rows with the same id and text
        get the same result, and `text_hash` distinguishes different texts under one id. The operation is
        idempotent: re-adding a batch, even after a partial failure, appends only the missing digests
        and returns the same results.
        """
        hash_columns = xxhash64("text").alias("text_hash"), text_digest(
            col("text")
        ).alias("digest")
        digests = written(select_id_and_text(docs).select("doc_id", *hash_columns))
        # Materialize, or Catalyst may push the anti-join below the aggregation and send all duplicates to one task.
        candidates = written(
            digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"))
        )
        self._folder.append(self.unseen(candidates))
        batch_digests = self._by_bucket(candidates.select("digest"))
        matched_entries = sized(
            self.entries().join(batch_digests.hint("merge"), "digest", "left_semi"),
            store=written,
        )
        joined = join_many_to_one(digests, matched_entries, ["digest"])
        return joined.select(
            "doc_id",
            "text_hash",
            "digest",
            "keep_id",
            expr("doc_id <=> keep_id AS kept"),
        )

    def drop_copies(self, docs: DataFrame) -> DataFrame:
        """Index a batch with `add` and return one full row per kept text, even if input rows are duplicated."""
        return filter_by_decisions(docs, self.add(docs))

    def _by_bucket(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._folder.buckets, "digest")
