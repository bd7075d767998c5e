"""Soft membership of documents in domains: naive Bayes over hashed words, with built-in functions alone."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    from_json,
    isnotnull,
    lit,
    log,
    pmod,
    posexplode_outer,
    when,
    xxhash64,
    zip_with,
)

from insightmill.llm.documents import text_or_empty, tokenize_words
from insightmill.operators.execution import with_column_evaluated_once, written

# Together these bound the part of the model that is broadcast for one pass over the texts to 16 MiB.
NUM_HASH_FEATURES = 2**15
DOMAINS_PER_PASS = 64
SMOOTHING = 0.5

_KEY_COLUMNS = ["doc_id", "source", "text_hash"]


def array_literal(values: Sequence, element_type: str) -> Column:
    """A list of any length as a single constant of a plan."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def _hashed_word_feature() -> Column:
    return when(isnotnull("word"), pmod(F.hash("word"), lit(NUM_HASH_FEATURES))).alias(
        "feature"
    )


@dataclass(frozen=True)
class DomainClassifier:
    """The words that the examples have in each domain, and their stored `(label, feature, count)`."""

    sizes: dict[str, int]
    counts: DataFrame

    @classmethod
    def fit(cls, labelled: DataFrame) -> "DomainClassifier":
        """Learn from all rows of `(text, label)`. Rows without a label or without words teach nothing."""
        examples = labelled.where("label IS NOT NULL").select(
            col("label").cast("string"), text_or_empty().alias("text")
        )
        words = examples.select(
            "label", explode(tokenize_words(col("text"))).alias("word")
        )
        counts = written(words.groupBy("label", _hashed_word_feature()).count())
        return cls(dict(sorted(counts.groupBy("label").sum("count").collect())), counts)

    @property
    def domains(self) -> tuple[str, ...]:
        """The labels, in the order of the posteriors."""
        return tuple(self.sizes)

    def profile(self, docs: DataFrame) -> DataFrame:
        """`(doc_id, source, text_hash, n_rows, n_tokens, posteriors)` for each distinct row of `docs`.

        Tokens are words, and `n_rows` counts the row's repeats. `posteriors` follow `domains`; a text
        without words gets the priors. Words are far from independent, so their evidence is divided by
        the root of their number, which keeps a mixed text from being given wholly to one domain.
        There may be any number of domains: the texts are read once for each `DOMAINS_PER_PASS`, and never shuffled.
        """
        passes = [
            self._logits(docs, some)
            for some in list(batched(self.sizes, DOMAINS_PER_PASS)) or [()]
        ]
        scored = passes[0]
        if len(passes) > 1:
            parts = (
                written(rows).withColumn("turn", lit(turn))
                for turn, rows in enumerate(passes)
            )
            in_turn = expr(
                "flatten(sort_array(collect_list(struct(turn, logits))).logits) AS logits"
            )
            scored = (
                reduce(DataFrame.union, parts)
                .groupBy(*_KEY_COLUMNS, "n_rows", "n_tokens")
                .agg(in_turn)
            )
        for name, value in (
            ("top", "array_max(logits)"),
            ("odds", "transform(logits, logit -> exp(logit - top))"),
            ("total", "aggregate(odds, 0D, (so_far, own) -> so_far + own)"),
        ):
            scored = with_column_evaluated_once(scored, name, expr(value))
        return scored.selectExpr(
            *_KEY_COLUMNS,
            "n_rows",
            "n_tokens",
            "transform(odds, own -> own / total) AS posteriors",
        )

    def _logits(self, docs: DataFrame, domains: Sequence[str]) -> DataFrame:
        def likelihood(domain: str) -> Column:
            seen = F.sum(when(col("label") == domain, col("count")).otherwise(0))
            return log(
                (seen + SMOOTHING)
                / (self.sizes[domain] + SMOOTHING * NUM_HASH_FEATURES)
            )

        likelihoods = (
            array(*map(likelihood, domains)).cast("array<double>").alias("likelihoods")
        )
        model = self.counts.groupBy("feature").agg(likelihoods)
        texts = docs.select(
            "doc_id", col("source").cast("string"), text_or_empty().alias("text")
        )
        words = texts.withColumn("text_hash", xxhash64("text")).select(
            *_KEY_COLUMNS,
            posexplode_outer(tokenize_words(col("text"))).alias("place", "word"),
        )
        known = words.select(*_KEY_COLUMNS, "place", _hashed_word_feature()).join(
            broadcast(model), "feature", "left"
        )
        summed = known.groupBy(*_KEY_COLUMNS).agg(
            expr("count_if(coalesce(place, 0) = 0) AS n_rows"),
            count("place").alias("all_tokens"),
            expr(
                f"array({', '.join(f'sum(likelihoods[{n}])' for n in range(len(domains)))}) AS evidence"
            ),
        )
        all_words = sum(self.sizes.values())
        damping = expr("sqrt(n_rows * greatest(all_tokens, 1))")
        priors = array_literal(
            [math.log(self.sizes[domain] / all_words) for domain in domains], "double"
        )
        logits = zip_with(
            "evidence",
            priors,
            lambda found, prior: coalesce(found / damping + prior, prior),
        )
        return summed.select(
            *_KEY_COLUMNS,
            "n_rows",
            expr("all_tokens div n_rows AS n_tokens"),
            logits.alias("logits"),
        )
