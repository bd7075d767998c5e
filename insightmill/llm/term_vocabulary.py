"""Per-language vocabularies of frequent terms, stored as transducers that map terms to lexicographic ordinals.

A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. The frequent terms are sorted,
and tasks build one transducer per key range ("stretch"), so the vocabulary need not fit on a single machine.
Term occurrences in a corpus can then be counted by ordinal.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    decode,
    instr,
    isnull,
    length,
    lit,
    pmod,
    posexplode,
)

from insightmill.llm.arrow_batches import (
    to_binary_array,
    iter_bounded_slices,
    to_bytes_and_offsets,
    sizes_to_offsets,
    set_default_batch_size,
)
from insightmill.llm.documents import get_shuffle_partitions, text_or_empty
from insightmill.llm.transducer import NOT_FOUND, Transducer
from insightmill.llm.worker_values import WorkerValue
from insightmill.operators.execution import sized, written
from insightmill.operators.joins import join_many_to_one

# Target total size of the keys in one transducer.
STRETCH_BYTES = 2**19
MAX_BROADCAST_BYTES = 64 * 2**20

_SPLIT_SLICE_BYTES = 4 * 2**20
# Keys are language + separator + term, so a language's terms sort together. This byte never occurs in UTF-8.
_SEPARATOR = b"\xff"
_NUM_SALTS = 8
# Maps each byte to its normalized form in a term, or to 0 if it is a delimiter.
_TERM_BYTE_TABLE = np.array(
    [
        byte if byte > 0x7F else (byte | 0x20) * chr(byte).isalpha()
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class TermVocabulary:
    """A vocabulary materialized in `stretches`, with one `(base, first_key, keys, transducer)` row per key range.

    `base` is the ordinal of the range's first key. `byte_count` is the total size of the transducers.
    """

    stretches: DataFrame
    byte_count: int

    @classmethod
    def build(cls, docs: DataFrame, min_documents: int) -> "TermVocabulary":
        """Build a vocabulary of the terms in at least `min_documents` rows per `lang`. Duplicate rows count separately."""
        spark = docs.sparkSession
        partial_counts = _padded_texts(docs).mapInArrow(
            _count_document_frequencies, "key binary, documents bigint"
        )
        doc_frequencies = partial_counts.groupBy("key").agg(
            F.sum("documents").alias("documents")
        )
        # Materialize first: the sort samples its input, which would otherwise count the corpus twice.
        frequent_keys = written(
            doc_frequencies.where(col("documents") >= min_documents).select("key")
        )
        key_ranges = frequent_keys.sort("key").mapInArrow(
            _build_transducers,
            "first_key binary, size int, keys array<binary>, transducer binary",
        )
        stored_ranges = written(key_ranges.withColumn("bytes", length("transducer")))
        # Safe to collect: one small row per half megabyte of vocabulary terms.
        range_index = (
            stored_ranges.select("first_key", "size", "bytes")
            .toArrow()
            .sort_by("first_key")
        )
        bases = pa.table(
            {
                "first_key": range_index["first_key"],
                "base": sizes_to_offsets(range_index["size"].to_numpy())[:-1],
            }
        )
        ranges_with_base = join_many_to_one(
            stored_ranges.drop("size", "bytes"),
            sized(spark.createDataFrame(bases)),
            ["first_key"],
        )
        return cls(ranges_with_base, sum(range_index["bytes"].to_pylist()))

    def terms(self) -> DataFrame:
        """Return `(ordinal, lang, term)` rows. A language's ordinals are contiguous and follow its terms' UTF-8 order."""
        keys = self.stretches.select("base", posexplode("keys").alias("place", "key"))
        # Decode as Latin-1 so that character positions equal byte positions.
        separator_pos = instr(decode("key", "ISO-8859-1"), _SEPARATOR.decode("latin-1"))
        return keys.withColumn("cut", separator_pos).selectExpr(
            "base + place AS ordinal",
            "string(substr(key, 1, cut - 1)) AS lang",
            "string(substr(key, cut + 1)) AS term",
        )

    def recount(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Count vocabulary terms per group, returning `(lang, source, ordinal, count)` rows and omitting zero counts.

        The transducers are broadcast if their total size is at most `max_broadcast_bytes`. Otherwise, term
        counts are pre-aggregated and shuffled to the transducer for their key range.
        """
        count_fn = (
            self._where_read
            if self.byte_count <= max_broadcast_bytes
            else self._where_stored
        )
        return (
            count_fn(_padded_texts(docs))
            .groupBy("lang", "source", "ordinal")
            .agg(F.sum("count").alias("count"))
        )

    def _where_read(self, texts: DataFrame) -> DataFrame:
        key_ranges = (
            self.stretches.select("first_key", "base", "transducer")
            .toArrow()
            .sort_by("base")
            .to_pydict()
        )
        loaded_transducers = list(map(Transducer.load, key_ranges["transducer"]))
        broadcast_vocab = WorkerValue(
            texts.sparkSession,
            (key_ranges["first_key"], key_ranges["base"], loaded_transducers),
        )

        def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first_keys, bases, transducers = broadcast_vocab.value
            for batch in iter_bounded_slices(batches, "text", _SPLIT_SLICE_BYTES):
                terms = _extract_terms(batch)
                ordinals = np.full(len(terms.keys), NOT_FOUND)
                for range_id, range_key_ids in _group_by_key_range(
                    terms.keys, first_keys
                ):
                    local_ordinals = transducers[range_id].ordinals(
                        terms.keys.take(range_key_ids)
                    )
                    ordinals[range_key_ids] = np.where(
                        local_ordinals == NOT_FOUND,
                        NOT_FOUND,
                        bases[range_id] + local_ordinals,
                    )
                row_indices, key_ids, counts = _count_terms_by_group(
                    batch, terms, (ordinals != NOT_FOUND)[terms.key]
                )
                groups = batch.select(["lang", "source"]).take(row_indices)
                yield groups.append_column(
                    "ordinal", pa.array(ordinals[key_ids])
                ).append_column("count", pa.array(counts))

        return texts.mapInArrow(
            count_terms, "lang string, source string, ordinal bigint, count bigint"
        )

    def _where_stored(self, texts: DataFrame) -> DataFrame:
        spark = texts.sparkSession
        range_index = (
            self.stretches.select("first_key", "base")
            .toArrow()
            .sort_by("base")
            .to_pydict()
        )
        broadcast_index = spark.sparkContext.broadcast(range_index)

        def assign_key_ranges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_bounded_slices(batches, "text", _SPLIT_SLICE_BYTES):
                terms = _extract_terms(batch)
                bases = np.full(len(terms.keys), NOT_FOUND)
                for range_id, range_key_ids in _group_by_key_range(
                    terms.keys, broadcast_index.value["first_key"]
                ):
                    bases[range_key_ids] = broadcast_index.value["base"][range_id]
                row_indices, key_ids, counts = _count_terms_by_group(
                    batch, terms, (bases != NOT_FOUND)[terms.key]
                )
                groups = batch.select(["lang", "source"]).take(row_indices).columns
                columns = [*groups, bases[key_ids], terms.keys.take(key_ids), counts]
                yield pa.record_batch(
                    columns, ["lang", "source", "base", "key", "count"]
                )

        partial_counts = texts.mapInArrow(
            assign_key_ranges,
            "lang string, source string, base bigint, key binary, count bigint",
        )
        term_counts = partial_counts.groupBy("lang", "source", "base", "key").agg(
            F.sum("count").alias("count")
        )
        # Rare terms can be heavily skewed toward one key range, so salt each range across several tasks.
        salted_counts = term_counts.withColumn(
            "salt", pmod(F.hash("source", "key"), lit(_NUM_SALTS))
        )
        replicated_transducers = self.stretches.selectExpr(
            "base", "transducer", f"explode(sequence(0, {_NUM_SALTS - 1})) AS salt"
        )
        combined = salted_counts.unionByName(
            replicated_transducers, allowMissingColumns=True
        )
        partitioned = combined.repartition(
            get_shuffle_partitions(spark), "base", "salt"
        )
        sorted_rows = partitioned.sortWithinPartitions(
            "base", isnull("transducer"), "key"
        )
        return sorted_rows.mapInArrow(
            _map_keys_to_ordinals,
            "lang string, source string, count bigint, ordinal bigint",
        )


def select_group_columns(docs: DataFrame) -> DataFrame:
    """Select `lang`, `source` and `text`, replacing nulls with empty strings."""
    group_columns = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("lang", "source")
    )
    return docs.select(*group_columns, text_or_empty().alias("text"))


def _padded_texts(docs: DataFrame) -> DataFrame:
    """Append a space to each text so that no term spans adjacent texts in a batch."""
    set_default_batch_size(docs.sparkSession)
    return select_group_columns(docs).withColumn("text", concat("text", lit(" ")))


class _BatchTerms(NamedTuple):
    """The distinct `keys` of a batch, plus the `row` index and `key` index of each term occurrence."""

    keys: pa.Array
    row: np.ndarray
    key: np.ndarray


def _extract_terms(batch: pa.RecordBatch) -> _BatchTerms:
    data, offsets = to_bytes_and_offsets(batch["text"])
    normalized = _TERM_BYTE_TABLE[data]
    is_term_byte = normalized > 0
    starts, stops = (
        np.flatnonzero(np.diff(is_term_byte, prepend=False)).reshape(-1, 2).T
    )
    row_indices = np.repeat(
        np.arange(batch.num_rows), np.diff(starts.searchsorted(offsets))
    )
    terms = pc.dictionary_encode(
        to_binary_array(normalized[is_term_byte], sizes_to_offsets(stops - starts))
    )
    langs = pc.dictionary_encode(batch["lang"].cast(pa.large_binary()))
    pairs = pc.dictionary_encode(
        langs.indices.to_numpy().astype(np.int64)[row_indices] << 32
        | terms.indices.to_numpy()
    )
    lang_ids, term_ids = np.divmod(pairs.dictionary.to_numpy(), 2**32)
    key_parts = (
        langs.dictionary.take(lang_ids),
        terms.dictionary.take(term_ids),
        pa.scalar(_SEPARATOR, pa.large_binary()),
    )
    return _BatchTerms(
        pc.binary_join_element_wise(*key_parts), row_indices, pairs.indices.to_numpy()
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_bounded_slices(batches, "text", _SPLIT_SLICE_BYTES):
        terms = _extract_terms(batch)
        distinct_pairs, _ = np.unique(terms.row << 32 | terms.key, return_counts=True)
        yield pa.record_batch(
            {"key": terms.keys, "documents": np.bincount(distinct_pairs % 2**32)}
        )


def _count_terms_by_group(
    batch: pa.RecordBatch, terms: _BatchTerms, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Count the occurrences selected by `mask` per group and key, returning (group's first row, key index, count) arrays."""
    lang_ids, source_ids = (
        pc.dictionary_encode(batch[name]).indices.to_numpy()
        for name in ("lang", "source")
    )
    _, first_rows, group_ids = np.unique(
        lang_ids.astype(np.int64) << 32 | source_ids,
        return_index=True,
        return_inverse=True,
    )
    pairs, counts = np.unique(
        first_rows[group_ids][terms.row[mask]] << 32 | terms.key[mask],
        return_counts=True,
    )
    return *np.divmod(pairs, 2**32), counts


def _group_by_key_range(
    keys: pa.Array, first_keys: list[bytes]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index of each range that contains any of `keys`, with the indices of those keys in sorted key order."""
    # The sort is stable, so a range's first key sorts before an equal lookup key.
    order = (
        pc.sort_indices(pa.concat_arrays([pa.array(first_keys, keys.type), keys]))
        .to_numpy()
        .astype(np.int64)
    )
    boundaries = np.append(np.flatnonzero(order < len(first_keys)), len(order))
    for range_id in np.flatnonzero(np.diff(boundaries) > 1):
        yield range_id, order[
            boundaries[range_id] + 1 : boundaries[range_id + 1]
        ] - len(first_keys)


def _split_key_ranges(keys: Iterable[bytes]) -> Iterator[list[bytes]]:
    range_keys, num_bytes = [], 0
    for key in keys:
        range_keys.append(key)
        num_bytes += len(key)
        if num_bytes >= STRETCH_BYTES:
            yield range_keys
            range_keys, num_bytes = [], 0
    if range_keys:
        yield range_keys


def _build_transducers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for keys in _split_key_ranges(
        key for batch in batches for key in batch["key"].to_pylist()
    ):
        columns = {"first_key": keys[:1], "size": np.int32([len(keys)]), "keys": [keys]}
        yield pa.record_batch(columns | {"transducer": [Transducer.build(keys).dump()]})


def _map_keys_to_ordinals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Look up the ordinal of each counted key. Each range's transducer row must precede the rows for its keys."""
    transducer = None
    for batch in batches:
        transducer_indices = np.flatnonzero(batch["transducer"].is_valid()).tolist()
        for start, stop in zip(
            [-1, *transducer_indices],
            [*transducer_indices, batch.num_rows],
            strict=True,
        ):
            if start >= 0:
                transducer = Transducer.load(batch["transducer"][start].as_py())
            if (key_rows := batch[start + 1 : stop]).num_rows:
                local_ordinals = transducer.ordinals(key_rows["key"])
                counts = key_rows.select(["lang", "source", "count"])
                yield counts.append_column(
                    "ordinal", pc.add(key_rows["base"], local_ordinals)
                ).filter(local_ordinals != NOT_FOUND)
