"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

The totals are additive, so an insert adds a document's counts, a delete subtracts them, and an update
does both. The cost of a batch depends only on its own documents, and no text is ever recounted.
"""

import hashlib
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, size, struct

from insightmill.llm.documents import text_or_empty, tokenize_words
from insightmill.sources import files

KEY_COLUMNS = ("source", "lang", "tokenizer_version")
MEASURE_COLUMNS = ("n_docs", "n_tokens", "n_bytes")

_LEDGER_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in KEY_COLUMNS),
        *(f"{name} bigint" for name in MEASURE_COLUMNS),
    ]
)
_CHANGES, _TOTALS = "changes", "totals"

# Maps each tokenizer version to a function that counts the tokens in a text column.
Tokenizers = Mapping[str, Callable[[Column], Column]]


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, as a baseline tokenizer."""
    return size(tokenize_words(text))


def count_tokens(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Return `doc_id`, `KEY_COLUMNS` and `MEASURE_COLUMNS` for each `(doc_id, source, lang, text)` row and tokenizer.

    Committing these counts unchanged inserts the documents. Duplicate rows count separately, a null text
    counts as a document with zero tokens, and a null source or language forms its own group.
    """
    texts = docs.select(
        "doc_id",
        *(col(name).cast("string") for name in KEY_COLUMNS[:2]),
        text_or_empty().alias("text"),
    )
    counts_by_version = [
        struct(
            lit(version).alias("tokenizer_version"),
            count_fn(col("text")).cast("long").alias("n_tokens"),
        )
        for version, count_fn in tokenizers.items()
    ]
    texts_with_measures = texts.selectExpr(
        "*", "1L AS n_docs", "bigint(octet_length(text)) AS n_bytes"
    )
    return texts_with_measures.select("*", inline(array(*counts_by_version))).select(
        "doc_id", *KEY_COLUMNS, *MEASURE_COLUMNS
    )


def deletion_delta(counts: DataFrame) -> DataFrame:
    """Return the delta that subtracts `counts` from the totals."""
    return counts.withColumns({name: -col(name) for name in MEASURE_COLUMNS})


def revision_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the delta that replaces documents' old counts with new ones, even if their source or language changed."""
    return deletion_delta(before).unionByName(after)


class _CommitMarker(NamedTuple):
    """The fields of a commit marker's file name. `holds` indicates whether its folder contains a delta or a snapshot."""

    number: str
    batch: str
    holds: str
    folder: str


class TokenLedger:
    """Token totals stored in a directory that supports a single writer and any number of concurrent readers.

    A batch becomes visible only once its empty marker file exists, so a failed commit does not affect the
    totals. Every `snapshot_interval` commits, a full snapshot of the totals is written instead of a delta.
    """

    def __init__(self, spark: SparkSession, path: str, snapshot_interval: int = 16):
        self.spark = spark
        self.path = path
        self._fold_every = snapshot_interval

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Apply signed deltas idempotently. Return True if applied, or False if `batch_id` was already committed."""
        batch_hash = hashlib.sha256(batch_id.encode()).hexdigest()
        commits = self._commits()
        if any(commit.batch == batch_hash for commit in commits):
            return False
        rows = changes.select(*KEY_COLUMNS, *MEASURE_COLUMNS)
        commit_type = _CHANGES
        if (len(commits) + 1) % self._fold_every == 0:
            rows = rows.union(self.totals())
            commit_type = _TOTALS
        folder = files.allocate_path(self.path, "rows")
        _sum_by_key(rows).write.parquet(folder)
        marker = _CommitMarker(
            f"{len(commits):012d}", batch_hash, commit_type, folder.rpartition("/")[2]
        )
        files.write_new(self.spark, f"{self.path}/commits/{'.'.join(marker)}", b"")
        return True

    def totals(self) -> DataFrame:
        """Return `MEASURE_COLUMNS` summed by `KEY_COLUMNS` over all commits, omitting groups that net to zero.

        Deltas are commutative, so a delete that arrives before its insert shows as negative until the insert is committed.
        """
        commits = self._commits()
        if not commits:
            return self.spark.createDataFrame([], _LEDGER_SCHEMA)
        last_snapshot_index = max(
            (i for i, commit in enumerate(commits) if commit.holds == _TOTALS),
            default=0,
        )
        folders = (
            f"{self.path}/{commit.folder}" for commit in commits[last_snapshot_index:]
        )
        return _sum_by_key(self.spark.read.schema(_LEDGER_SCHEMA).parquet(*folders))

    def _commits(self) -> list[_CommitMarker]:
        marker_names = files.list_names(self.spark, f"{self.path}/commits")
        return [
            _CommitMarker(*name.split("."))
            for name in marker_names
            if not name.startswith(".")
        ]


def _sum_by_key(rows: DataFrame) -> DataFrame:
    sums = rows.groupBy(*KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in MEASURE_COLUMNS)
    )
    return sums.where(" OR ".join(f"{name} <> 0" for name in MEASURE_COLUMNS))
