"""An n-gram language model with Katz backoff (Katz, "Estimation of Probabilities from Sparse Data", 1987).

    P(w | h) = discounted count of hw / count of h    if hw was seen,
             = backoff weight of h * P(w | h')        otherwise, where h' is h without its first word.

Good-Turing discounting removes probability mass from low counts. The backoff weight of h redistributes
exactly that mass to the words not seen after h, so every distribution sums to one:

    backoff weight of h = (total discount after h / count of h)
                          / (1 - discounted count after h' of the words seen after h / count of h').

No n-grams are pruned. The vocabulary, the counts of each order and the two sums behind each backoff weight
are stored in separate tables, hash-partitioned by key; none is collected or broadcast.
"""

import json
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from insightmill.llm.arrow_batches import sizes_to_offsets
from insightmill.llm.blocks import (
    SHARD_SCHEMA,
    Block,
    KeyExtractor,
    KeyTable,
    group_into_blocks,
    lookup_keys,
    map_blocks,
    choose_shard_count,
    stored,
    sum_by_key,
    work_folder,
)
from insightmill.llm.buckets import BucketedFolder
from insightmill.llm.documents import get_shuffle_partitions, text_or_empty
from insightmill.llm.key_arrays import hashes_to_keys, pack, unpack
from insightmill.llm.word_arrays import hash_distinct_words, concat_ranges, split_words
from insightmill.operators.execution import written
from insightmill.sources import files

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
# Added to every context count, so some mass remains for backoff even if none of the context's n-grams is discounted.
RESERVED_MASS = 0.01
# Discounted counts are integer multiples of 1 / _FIXED_POINT_SCALE, so their sums are exact in any order.
_FIXED_POINT_SCALE = 2**16
_METADATA_FILE = "model.json"

_TEXT_BLOCK_SCHEMA = """doc_ids array<bigint>, texts binary, tokens binary, words binary, word_counts binary,
    word_count bigint, token_count bigint, train_tokens bigint"""
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


def good_turing_discounts(counts_of_counts: dict[int, int]) -> list[int]:
    """Return the fixed-point amount to subtract from each n-gram count from 0 to `MAX_DISCOUNTED_COUNT + 1`.

    The amount is zero where the estimate is not a valid discount, as in a tiny or very repetitive corpus.
    """
    frequencies = [
        counts_of_counts.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)
    ]
    discounts = [0] * len(frequencies)
    cutoff_ratio = (
        (MAX_DISCOUNTED_COUNT + 1) * frequencies[-1] / frequencies[1]
        if frequencies[1]
        else 1
    )
    for count in range(1, MAX_DISCOUNTED_COUNT + 1):
        if frequencies[count] and cutoff_ratio < 1:
            ratio = (
                (count + 1) * frequencies[count + 1] / (count * frequencies[count])
                - cutoff_ratio
            ) / (1 - cutoff_ratio)
            if 0 < ratio < 1:
                discounts[count] = int(count * (1 - ratio) * _FIXED_POINT_SCALE)
    return discounts


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model with tables stored under `path`. `losses` holds the `good_turing_discounts` of each order.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token.
    Words are identified by a 63-bit hash. All out-of-vocabulary words map to one token, whose
    `unknown_count` is the total discount taken from the unigram counts.
    """

    path: str
    train_tokens: int
    vocabulary_size: int
    unknown_count: float
    losses: list[list[int]]
    word_shards: int
    ngram_shards: int
    buckets: int

    @classmethod
    def fit(cls, docs: DataFrame, path: str, order: int = 3) -> "KatzModel":
        """Count the n-grams in all rows of `docs`, including duplicates, and write the model to a new folder.

        A null text contributes only its end token. If `docs` is empty, every token is unknown and has probability one.
        """
        with work_folder(docs.sparkSession) as work_dir:
            return _fit_model(docs, lit(True), path, order, work_dir)[0]

    @classmethod
    def fit_and_score(
        cls, docs: DataFrame, is_training: Column, path: str, order: int = 3
    ) -> tuple["KatzModel", DataFrame]:
        """Fit on the rows where `is_training` is true and score all rows, reading and tokenizing each text once."""
        with work_folder(docs.sparkSession) as work_dir:
            model, text_blocks = _fit_model(docs, is_training, path, order, work_dir)
            return model, model._score(text_blocks, work_dir)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        """Load the model written to `path` by a completed `fit`."""
        return cls(
            path, **json.loads(files.read_bytes(spark, f"{path}/{_METADATA_FILE}"))
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every input row, even if its id is null or duplicated. The model tables are read but not shuffled.

        `score` is the text's log10 probability, and `base_score` is its log10 probability under a unigram model
        with add-0.5 smoothing. `n_tokens` includes the end token, and `n_known` counts the tokens seen in training.
        """
        spark = docs.sparkSession
        with work_folder(spark) as work_dir:
            with work_folder(spark) as staging_dir:
                text_blocks = stored(
                    _build_text_blocks(docs, lit(False)), f"{staging_dir}/texts"
                )
                text_blocks = _attach_word_ids(
                    text_blocks, self._table(spark, "vocabulary"), staging_dir, work_dir
                )
            return self._score(text_blocks, work_dir)

    def _table(self, spark: SparkSession, kind: str, size: int = 1) -> KeyTable:
        df = BucketedFolder(
            spark, f"{self.path}/{kind}_{size}", SHARD_SCHEMA, "block", self.buckets
        ).read()
        return KeyTable(df, self.word_shards if size == 1 else self.ngram_shards)

    def _score(self, text_blocks: DataFrame, work_dir: str) -> DataFrame:
        word_count = _sum_column(text_blocks, "word_count")
        token_count = _sum_column(text_blocks, "token_count")

        def lookup(
            query_blocks: DataFrame, kind: str, size: int, key_fn: KeyExtractor
        ) -> DataFrame:
            table = _replicate_for_lookups(
                self._table(text_blocks.sparkSession, kind, size),
                word_count if size == 1 else token_count,
            )
            return lookup_keys(query_blocks, table, key_fn, f"{kind}_{size}", work_dir)

        ngram_sizes = range(2, len(self.losses) + 1)
        for size in ngram_sizes:
            text_blocks = text_blocks.join(
                lookup(text_blocks, "counts", size, partial(_uncertain_ngrams, size)),
                "block",
            )
        for weights in [
            lookup(text_blocks, "weights", size - 1, partial(_backoff_contexts, size))
            for size in ngram_sizes
        ]:
            text_blocks = text_blocks.join(weights, "block")
        scorer = _Scorer(
            self.train_tokens, self.vocabulary_size, self.unknown_count, self.losses
        )
        return written(map_blocks(text_blocks, _SCORE_SCHEMA, scorer.score_block))


@dataclass(frozen=True)
class _Scorer:
    """The small set of model parameters that tasks need, in addition to their lookup results, to score texts."""

    train_tokens: int
    vocabulary_size: int
    unknown_count: float
    losses: list[list[int]]

    def score_block(self, block: Block) -> pa.RecordBatch:
        texts = _Texts(block)
        is_predicted = texts.history > 0
        word_counts = texts.counts(1)
        base_probs = (word_counts + 0.5) / (
            self.train_tokens + 0.5 * (self.vocabulary_size + 1)
        )

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(
                np.where(is_predicted, values, 0), texts.offsets[:-1]
            )

        return pa.record_batch(
            {
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "n_tokens": np.diff(texts.offsets) - 1,
                "n_known": sum_per_text(word_counts > 0),
                "base_score": sum_per_text(np.log10(base_probs)),
                "score": sum_per_text(
                    np.log10(self._probabilities(texts, len(self.losses)))
                ),
            }
        )

    def _probabilities(self, texts: "_Texts", size: int) -> np.ndarray:
        """Return the probability of each token given the preceding `size - 1` tokens."""
        counts = texts.counts(size)
        context_counts = self._context_counts(texts, size)
        if size == 1:
            unseen_probs = (self.unknown_count + RESERVED_MASS) / context_counts
        else:
            backoff_mask = texts.backs_off(size)
            discount_mass, seen_mass = (
                np.broadcast_to(
                    unpack(texts.block[f"weights_{size - 1}"]), (2, backoff_mask.sum())
                )
                / _FIXED_POINT_SCALE
            )
            lower_context_counts = self._context_counts(texts, size - 1)[backoff_mask]
            unseen_probs = self._probabilities(texts, size - 1)
            unseen_probs[backoff_mask] *= (
                (discount_mass + RESERVED_MASS)
                / context_counts[backoff_mask]
                * lower_context_counts
                / (lower_context_counts - seen_mass)
            )
        return np.where(
            counts > 0,
            (
                counts
                - _discounts_for_counts(counts, self.losses[size - 1])
                / _FIXED_POINT_SCALE
            )
            / context_counts,
            unseen_probs,
        )

    def _context_counts(self, texts: "_Texts", size: int) -> np.ndarray:
        if size == 1:
            return np.full(len(texts.history), self.train_tokens + RESERVED_MASS)
        return np.roll(texts.counts(size - 1), 1) + RESERVED_MASS


def _fit_model(
    docs: DataFrame, is_training: Column, path: str, order: int, work_dir: str
) -> tuple[KatzModel, DataFrame]:
    """Fit the model and return it along with the blocks of all texts, with word ids attached."""
    spark = docs.sparkSession
    if order < 1 or files.list_names(spark, path):
        raise ValueError("a model needs an order of at least 1 and a new folder")

    def write_sums(
        kind: str,
        size: int,
        blocks: DataFrame,
        key_fn: KeyExtractor,
        value_fn: KeyExtractor | None = None,
    ) -> KeyTable:
        shards = word_shards if size == 1 else ngram_shards
        return sum_by_key(
            blocks,
            shards,
            key_fn,
            f"{path}/{kind}_{size}",
            value_fn,
            2 if kind == "weights" else 1,
        )

    with work_folder(spark) as staging_dir:
        text_blocks = stored(
            _build_text_blocks(docs, is_training), f"{staging_dir}/texts"
        )
        train_tokens = _sum_column(text_blocks, "train_tokens")
        word_shards = choose_shard_count(spark, _sum_column(text_blocks, "word_count"))
        ngram_shards = choose_shard_count(spark, train_tokens)
        word_counts = sum_by_key(
            text_blocks.drop("tokens"),
            word_shards,
            _training_words,
            f"{staging_dir}/words",
            _training_word_counts,
        )
        words_with_ids = map_blocks(
            word_counts.rows, SHARD_SCHEMA, partial(_assign_word_ids, word_shards)
        )
        vocabulary = KeyTable(
            stored(words_with_ids, f"{path}/vocabulary_1"), word_shards
        )
        text_blocks = _attach_word_ids(text_blocks, vocabulary, staging_dir, work_dir)

    count_tables = [
        write_sums(
            "counts",
            1,
            vocabulary.rows,
            lambda shard: _unpack_sums(shard)[:1],
            lambda shard: _unpack_sums(shard)[1:],
        )
    ]
    count_tables += [
        write_sums("counts", size, text_blocks, partial(_training_ngrams, size))
        for size in range(2, order + 1)
    ]
    count_histograms = [_counts_of_counts(table) for table in count_tables]
    discounts = [good_turing_discounts(histogram) for histogram in count_histograms]
    for size in range(1, order):
        with work_folder(spark) as lookup_dir:
            ngrams = count_tables[size].rows
            suffix_counts = lookup_keys(
                ngrams.drop("sums"),
                count_tables[size - 1],
                _suffix_keys,
                "shorter",
                lookup_dir,
            )
            weight_terms_fn = partial(
                _backoff_weight_terms, discounts[size], discounts[size - 1]
            )
            write_sums(
                "weights",
                size,
                ngrams.join(suffix_counts, "block"),
                _context_keys,
                weight_terms_fn,
            )

    metadata = {
        "train_tokens": train_tokens,
        "vocabulary_size": sum(count_histograms[0].values()),
        "unknown_count": sum(
            discount * count_histograms[0].get(count, 0)
            for count, discount in enumerate(discounts[0])
        )
        / _FIXED_POINT_SCALE,
        "losses": discounts,
        "word_shards": word_shards,
        "ngram_shards": ngram_shards,
        "buckets": get_shuffle_partitions(spark),
    }
    files.write_new(spark, f"{path}/{_METADATA_FILE}", json.dumps(metadata).encode())
    return KatzModel(path, **metadata), text_blocks


class _Texts:
    """A block's texts as one token sequence, each wrapped in boundary tokens, plus the lookup results so far.

    Start and end can share one token, since both occur once per text and n-grams never span texts.
    """

    def __init__(self, block: Block):
        self.lengths, self.learned = unpack(block["texts"])
        self.block, self.offsets = block, sizes_to_offsets(self.lengths)
        self.history = concat_ranges(np.zeros_like(self.lengths), self.lengths)
        self._tokens = unpack(block["tokens"])[0]
        self._entries = unpack(block["entries"])
        self._counts: dict[int, np.ndarray] = {}

    def ngrams(self, size: int, end_mask: np.ndarray) -> np.ndarray:
        """Return the word ids of the n-grams ending at the tokens selected by `end_mask`."""
        word_ids = self._entries[0].take(self._tokens, mode="clip")
        starts = np.flatnonzero(end_mask[size - 1 :])
        ngrams = np.empty((size, len(starts)), np.int64)
        for offset, field in enumerate(ngrams):
            word_ids[offset:].take(starts, out=field, mode="clip")
        return ngrams

    def counts(self, size: int) -> np.ndarray:
        """Return the training count of the n-gram ending at each token."""
        if size not in self._counts and size == 1:
            self._counts[1] = self._entries[-1].take(self._tokens, mode="clip")
        elif size not in self._counts:
            lower_bound, upper_bound = self._bounds(size)
            lower_bound[np.flatnonzero(lower_bound < upper_bound)] = unpack(
                self.block[f"counts_{size}"]
            )[0]
            self._counts[size] = lower_bound
        return self._counts[size]

    def uncertain(self, size: int) -> np.ndarray:
        """Return a mask of the tokens that end an n-gram whose count must be looked up."""
        return np.less(*self._bounds(size))

    def backs_off(self, size: int) -> np.ndarray:
        """Return a mask of the tokens that end an unseen n-gram whose context was seen."""
        return (
            (self.history >= size - 1)
            & np.roll(self.counts(size - 1) > 0, 1)
            & (self.counts(size) == 0)
        )

    def _bounds(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Bound each n-gram's count: at least one in a training text, and at most the count of its prefix or suffix."""
        suffix_counts = self.counts(size - 1)
        upper_bound = np.minimum(suffix_counts, np.roll(suffix_counts, 1))
        upper_bound[self.history < size - 1] = 0
        return (
            np.minimum(upper_bound, np.repeat(self.learned, self.lengths)),
            upper_bound,
        )


def _build_text_blocks(docs: DataFrame, is_training: Column) -> DataFrame:
    """Tokenize documents into blocks: `words` holds distinct word hashes, boundary token first, and `tokens` indexes it."""

    def encode_batch(batch: pa.RecordBatch) -> Block:
        words, offsets = split_words(pc.ascii_lower(batch["text"]))
        hashes, word_indices = hash_distinct_words(words)
        frequency_order = np.argsort(-np.bincount(word_indices), kind="stable")
        local_ids = np.empty_like(frequency_order)
        local_ids[frequency_order] = np.arange(1, len(local_ids) + 1)
        lengths = np.diff(offsets) + 2
        training_mask = batch["training"].to_numpy(zero_copy_only=False)
        tokens = np.zeros(lengths.sum(), np.int64)
        tokens[concat_ranges(sizes_to_offsets(lengths)[:-1] + 1, lengths - 2)] = (
            local_ids[word_indices]
        )
        word_counts = np.bincount(
            tokens[np.repeat(training_mask, lengths)], minlength=len(local_ids) + 1
        )
        word_counts[0] = training_mask.sum()
        return {
            "doc_ids": batch["doc_id"].to_pylist(),
            "texts": pack(np.stack([lengths, training_mask])),
            "tokens": pack(tokens[None]),
            "words": pack(hashes_to_keys(np.insert(hashes[0][frequency_order], 0, 0))),
            "word_counts": pack(word_counts[None]),
            "word_count": len(word_counts),
            "token_count": len(tokens),
            "train_tokens": word_counts.sum(),
        }

    flagged_docs = docs.select(
        col("doc_id").cast("long"), text_or_empty(), is_training.eqNullSafe(True)
    )
    return group_into_blocks(
        flagged_docs.toDF("doc_id", "text", "training"),
        "text",
        _TEXT_BLOCK_SCHEMA,
        encode_batch,
    )


def _attach_word_ids(
    text_blocks: DataFrame, vocabulary: KeyTable, staging_dir: str, output_dir: str
) -> DataFrame:
    """Rewrite the blocks, replacing word hashes with their vocabulary `entries` (id and count)."""
    vocabulary = _replicate_for_lookups(
        vocabulary, _sum_column(text_blocks, "word_count")
    )
    words = text_blocks.select("block", "words")
    entries = lookup_keys(
        words, vocabulary, lambda block: unpack(block["words"]), "entries", staging_dir
    )
    return stored(
        text_blocks.drop("words", "word_counts").join(entries, "block"),
        f"{output_dir}/texts",
    )


def _replicate_for_lookups(table: KeyTable, key_count: int) -> KeyTable:
    """Return the table with enough replicas for a small model to score a large corpus."""
    return replace(
        table,
        copies=max(
            1, choose_shard_count(table.rows.sparkSession, key_count) // table.shards
        ),
    )


def _sum_column(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _counts_of_counts(table: KeyTable) -> dict[int, int]:
    """Return the number of n-grams with each count. Counts above `MAX_DISCOUNTED_COUNT + 1` share one bin."""

    def build_histogram(shard: Block) -> pa.RecordBatch:
        histogram = np.bincount(
            np.minimum(_unpack_sums(shard)[0], MAX_DISCOUNTED_COUNT + 2)
        )
        return pa.record_batch(
            {"count": np.arange(len(histogram)), "ngrams": histogram}
        )

    shard_histograms = map_blocks(
        table.rows.select("sums"), "count bigint, ngrams bigint", build_histogram
    )
    return dict(shard_histograms.groupBy("count").sum("ngrams").collect())


def _assign_word_ids(shards: int, shard: Block) -> pa.RecordBatch:
    """Prepend an id to each count. Ids are interleaved across shards so frequent words get small ids, which compress well."""
    counts = _unpack_sums(shard)[0]
    word_ids = np.argsort(np.argsort(-counts, kind="stable")) * shards + shard["block"]
    return pa.RecordBatch.from_pylist(
        [shard | {"sums": pack(np.stack([word_ids, counts]))}]
    )


def _backoff_weight_terms(
    losses: list[int], lower_order_losses: list[int], shard: Block
) -> np.ndarray:
    """Return each n-gram's discount and the discounted count of its lower-order suffix, both in fixed point."""
    suffix_counts = unpack(shard["shorter"])[0]
    return np.stack(
        [
            _discounts_for_counts(_unpack_sums(shard)[0], losses),
            suffix_counts * _FIXED_POINT_SCALE
            - _discounts_for_counts(suffix_counts, lower_order_losses),
        ]
    )


def _discounts_for_counts(counts: np.ndarray, losses: list[int]) -> np.ndarray:
    return np.take(losses, counts, mode="clip")


def _training_words(block: Block) -> np.ndarray:
    return unpack(block["words"])[:, unpack(block["word_counts"])[0] > 0]


def _training_word_counts(block: Block) -> np.ndarray:
    counts = unpack(block["word_counts"])
    return counts[None, counts > 0]


def _training_ngrams(size: int, block: Block) -> np.ndarray:
    texts = _Texts(block)
    return texts.ngrams(
        size, (texts.history >= size - 1) & np.repeat(texts.learned > 0, texts.lengths)
    )


def _uncertain_ngrams(size: int, block: Block) -> np.ndarray:
    texts = _Texts(block)
    return texts.ngrams(size, texts.uncertain(size))


def _backoff_contexts(size: int, block: Block) -> np.ndarray:
    texts = _Texts(block)
    return texts.ngrams(size, texts.backs_off(size))[:-1]


def _context_keys(shard: Block) -> np.ndarray:
    return unpack(shard["keys"])[:-1]


def _suffix_keys(shard: Block) -> np.ndarray:
    return unpack(shard["keys"])[1:]


def _unpack_sums(shard: Block) -> np.ndarray:
    return unpack(shard["sums"])
