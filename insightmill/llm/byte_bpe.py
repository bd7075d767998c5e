"""Byte-level BPE encoding over overlapping chunks, and decoding.

A text is split into overlapping chunks, and each chunk is pre-tokenised independently. A chunk that starts
inside a pre-token has incorrect boundaries at first, but the split pattern has no lookbehind, so it is
correct from the first boundary it shares with the previous chunk. The chunks are stitched at those
boundaries, and the spans between them are encoded. A long text is thus distributed over many tasks and
still gets the same ids as a single pass. Single-chunk texts need no stitching and are encoded without a shuffle.
"""

import base64
import os
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_min,
    arrow_udf,
    collect_list,
    expr,
    flatten,
    lag,
    lead,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_extract_all,
    sort_array,
    struct,
)

from insightmill.llm.arrow_batches import (
    iter_bounded_slices,
    sizes_to_offsets,
    set_default_batch_size,
)
from insightmill.llm.documents import select_id_and_text, get_shuffle_partitions
from insightmill.llm.vocabulary import Vocabulary
from insightmill.operators.execution import written
from insightmill.sources import files

# The pre-tokenisation pattern that corresponds to the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Hex code points of the letters and numbers added after Unicode 16. `regex` recognises them, but
# tiktoken uses Unicode 16 and so splits on them like any other symbol.
_POST_UNICODE_16_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
_POST_UNICODE_16_CLASS = "".join(
    "-".join(chr(int(end, 16)) for end in span.split("-"))
    for span in _POST_UNICODE_16_RANGES.split()
)

_SPLITTER = regex.compile(SPLIT_PATTERN)
_UNICODE_16_SPLITTER = regex.compile(
    re.sub(r"\\p\{[LN]\}", rf"[\g<0>--[{_POST_UNICODE_16_CLASS}]]", SPLIT_PATTERN),
    regex.VERSION1,
)
# Prefilter with one wide range, which rejects most characters much faster than the full character class.
_POST_UNICODE_16_CHAR = re.compile(
    f"[{_POST_UNICODE_16_CLASS[0]}-{_POST_UNICODE_16_CLASS[-1]}](?<=[{_POST_UNICODE_16_CLASS}])"
)
# Maximum lookahead the pattern needs to determine a boundary.
_LOOKAHEAD_CHARS = 2
# A chunk that starts inside a pre-token can match a contraction and produce a false boundary, up to this offset.
_UNSTABLE_PREFIX_LENGTH = 3
# Larger slices have a higher proportion of duplicate pre-tokens.
_ENCODE_SLICE_BYTES = 2 * 2**20


def pre_tokens(text: str, following: str = "") -> list[str]:
    """Split `text`, which must end at a boundary, into pre-tokens, using `following` as lookahead context."""
    full_text = text + following
    pieces = (
        _UNICODE_16_SPLITTER if _POST_UNICODE_16_CHAR.search(full_text) else _SPLITTER
    ).findall(full_text, concurrent=False)
    if following:
        del pieces[bisect_right(list(accumulate(map(len, pieces))), len(text)) :]
    return pieces


def _get_worker_vocabulary(broadcast: Broadcast) -> Vocabulary:
    """Build the vocabulary once per worker and cache it in the broadcast value, which is reused across tasks."""
    if "tables" not in broadcast.value:
        broadcast.value["tables"] = Vocabulary(broadcast.value["ranks"])
    return broadcast.value["tables"]


class ByteBpe:
    """A tokenizer loaded from a file of base64 tokens and their ranks, by default in the local folder TOKENIZER_DIR.

    The vocabulary has a fixed size and is broadcast. Special tokens are not supported: they are encoded
    as ordinary text.
    """

    def __init__(self, spark: SparkSession, ranks_path: str | None = None):
        path = (
            ranks_path
            or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_RANKS_FILE}"
        )
        entries = (
            line.split() for line in files.read_bytes(spark, path).splitlines() if line
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._vocabulary = spark.sparkContext.broadcast({"ranks": ranks})
        set_default_batch_size(spark)

    def encode(
        self,
        docs: DataFrame,
        chunk_chars: int = 32_768,
        overlap_chars: int = 256,
        *,
        then_decode: bool = False,
    ) -> DataFrame:
        """Return `(doc_id, ids)` for each input row, even if `doc_id` is null or duplicated.

        A null or empty text has no token ids. Chunks start `chunk_chars` apart and overlap by
        `overlap_chars`; neither setting affects the ids. `then_decode` also applies `decode`, without
        a second Python process per task.
        """
        if not _LOOKAHEAD_CHARS < overlap_chars <= chunk_chars:
            raise ValueError(
                f"overlap_chars must be above {_LOOKAHEAD_CHARS} and at most chunk_chars"
            )
        texts = select_id_and_text(docs)
        is_long = length("text") > chunk_chars
        encoded_short = self._encode_spans(
            texts.where(~is_long).withColumn("following", lit("")), then_decode
        )

        # Materializing the chunks keeps the generated row ids stable across task retries.
        long_texts = texts.where(is_long).withColumn(
            "row", monotonically_increasing_id()
        )
        chunks = _repartition_chunks(
            written(_split_into_chunks(long_texts, chunk_chars, overlap_chars))
        )
        spans = _stitch_chunks(
            _pre_tokenise(chunks, chunk_chars, overlap_chars), chunk_chars
        )
        ordered_ids = flatten(sort_array(collect_list(struct("part", "ids")))["ids"])
        encoded_long = (
            self._encode_spans(_repartition_chunks(spans))
            .groupBy("row", "doc_id")
            .agg(ordered_ids.alias("ids"))
            .drop("row")
        )
        return encoded_short.unionByName(
            self.decode(encoded_long) if then_decode else encoded_long
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Set the column `decoded` to the concatenated bytes of the tokens in `ids`.

        The result is null if `ids` is null or contains a null or unknown id. The bytes are valid UTF-8
        whenever the ids encode a complete text.
        """
        input_df = encoded.drop("decoded")
        return input_df.mapInArrow(
            partial(_decode_batches, self._vocabulary),
            f"{input_df.schema.toDDL()}, decoded binary",
        )

    def count(self, text: Column) -> Column:
        """Return the number of tokens that `encode` produces for `text`."""
        vocabulary = self._vocabulary

        @arrow_udf("long")
        def token_count(texts: pa.Array) -> pa.Array:
            counts = [pa.array([], pa.int32())]
            for batch in iter_bounded_slices(
                [pa.record_batch({"text": texts.fill_null("")})],
                "text",
                _ENCODE_SLICE_BYTES,
            ):
                pieces = list(map(pre_tokens, batch["text"].to_pylist()))
                counts.append(
                    _get_worker_vocabulary(vocabulary).encode(pieces).value_lengths()
                )
            return pa.concat_arrays(counts).cast(pa.int64())

        return token_count(text)

    def _encode_spans(self, spans: DataFrame, then_decode: bool = False) -> DataFrame:
        encode, decode = (
            partial(step, self._vocabulary)
            for step in (_encode_batches, _decode_batches)
        )
        schema = f"{spans.drop('text', 'following').schema.toDDL()}, ids array<int>"
        if then_decode:
            return spans.mapInArrow(
                lambda batches: decode(encode(batches)), f"{schema}, decoded binary"
            )
        return spans.mapInArrow(encode, schema)


def _encode_batches(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each batch, replacing `text` and its lookahead column `following` with `ids`."""
    for batch in iter_bounded_slices(batches, "text", _ENCODE_SLICE_BYTES):
        texts = batch["text"].to_pylist()
        following = batch["following"].to_pylist()
        ids = _get_worker_vocabulary(vocabulary).encode(
            list(map(pre_tokens, texts, following))
        )
        yield batch.drop_columns(["text", "following"]).append_column("ids", ids)


def _decode_batches(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "decoded", _get_worker_vocabulary(vocabulary).decode(batch["ids"])
        )


def _repartition_chunks(chunks: DataFrame) -> DataFrame:
    return chunks.repartition(
        get_shuffle_partitions(chunks.sparkSession), "row", "part"
    )


def _split_into_chunks(
    docs: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split each text into overlapping chunks and return `(row, doc_id, part, text)` for each chunk."""
    base_chunks = regexp_extract_all("text", lit(f"(?s).{{1,{chunk_chars}}}+"), 0)
    chunks_sql = f"transform(cores, (core, i) -> concat_ws('', core, left(get(cores, i + 1), {overlap_chars})))"
    return docs.withColumn("cores", base_chunks).selectExpr(
        "row", "doc_id", f"posexplode({chunks_sql}) AS (part, text)"
    )


def _pre_tokenise(chunks: DataFrame, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """Add `head` and `tail`: the stable boundaries in a chunk's two overlaps, as offsets from each overlap's start."""

    def find_boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_slices(batches, "text"):
            heads, tails = [], []
            for text in batch["text"].to_pylist():
                offsets = sizes_to_offsets(
                    np.fromiter(map(len, pre_tokens(text)), np.int64)
                )
                stable_offsets = offsets[
                    offsets <= len(text) - _LOOKAHEAD_CHARS
                ].astype(np.int32)
                heads.append(stable_offsets[stable_offsets < overlap_chars])
                tails.append(
                    stable_offsets[
                        stable_offsets >= max(chunk_chars, _UNSTABLE_PREFIX_LENGTH + 1)
                    ]
                    - chunk_chars
                )
            list_type = pa.list_(pa.int32())
            yield batch.append_column("head", pa.array(heads, list_type)).append_column(
                "tail", pa.array(tails, list_type)
            )

    return chunks.mapInArrow(
        find_boundaries, f"{chunks.schema.toDDL()}, head array<int>, tail array<int>"
    )


def _stitch_chunks(chunks: DataFrame, chunk_chars: int) -> DataFrame:
    """Return `(row, doc_id, part, text, following)` for the spans between boundaries shared by adjacent chunks.

    Adjacent chunks with no shared boundary, e.g. inside a pre-token longer than the overlap, merge into one span.
    """
    chunk_window = Window.partitionBy("row").orderBy("part")
    end_sql = f"{chunk_chars} + coalesce(seam, 0)"
    return (
        chunks.withColumn(
            "seam", array_min(array_intersect("tail", lead("head").over(chunk_window)))
        )
        .withColumn("start", lag("seam").over(chunk_window))
        .withColumn("span", F.count("start").over(chunk_window))
        .withColumn(
            "own", expr(f"substring(left(text, {end_sql}), coalesce(start, 0) + 1)")
        )
        .groupBy("row", "doc_id", "span")
        .agg(
            array_join(
                sort_array(collect_list(struct("part", "own")))["own"], ""
            ).alias("text"),
            max_by(
                expr(f"substring(text, {end_sql} + 1, {_LOOKAHEAD_CHARS})"), "part"
            ).alias("following"),
        )
        .withColumnRenamed("span", "part")
    )
