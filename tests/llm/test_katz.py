import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from insightmill.llm.katz import RESERVED_MASS, KatzModel, good_turing_discounts
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, lower_words

START, END = ("start",), ("end",)


class ReferenceKatz:
    """Dictionary-based Katz model that computes each backoff weight by summing probabilities."""

    def __init__(self, texts, order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        self.weights = {}
        for text in texts:
            for context, word in self.events(text):
                for start in range(len(context) + 1):
                    self.followers[context[start:]][word] += 1
        counts_of_counts = [Counter() for _ in range(order)]
        for context, counts in self.followers.items():
            counts_of_counts[len(context)].update(counts.values())
        self.losses = [
            good_turing_discounts(histogram) for histogram in counts_of_counts
        ]

    def events(self, text):
        tokens = (START, *lower_words(text), END)
        return [
            (tokens[max(0, i - self.order + 1) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, context, word) -> float:
        counts = self.followers.get(context, Counter())
        if word in counts:
            return (
                counts[word] - self.losses[len(context)][min(counts[word], 6)] / 2**16
            ) / (counts.total() + RESERVED_MASS)
        if context not in self.weights:
            lower_order_mass = (
                sum(self.probability(context[1:], other) for other in counts)
                if context
                else 0
            )
            self.weights[context] = (
                1 - sum(self.probability(context, other) for other in counts)
            ) / (1 - lower_order_mass)
        return self.weights[context] * (
            self.probability(context[1:], word) if context else 1
        )

    def score(self, text) -> float:
        return sum(math.log10(self.probability(*event)) for event in self.events(text))


def zipf_texts(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    lengths = (rng.randint(0, 40) for _ in range(count))
    return [
        " ".join(f"W{int(rng.paretovariate(0.45))}" for _ in range(length))
        for length in lengths
    ]


def test_good_turing_total_discount_equals_singleton_count():
    count_of_counts = {1: 1000, 2: 300, 3: 140, 4: 85, 5: 57, 6: 41}
    discounts = [
        discount / 2**16 for discount in good_turing_discounts(count_of_counts)
    ]
    assert discounts[1] == pytest.approx(1 - (0.6 - 0.246) / (1 - 0.246), abs=1e-4)
    assert sum(
        discounts[count] * count_of_counts[count] for count in count_of_counts
    ) == pytest.approx(1000, rel=1e-4)
    assert not any(
        any(good_turing_discounts(degenerate)) for degenerate in ({}, {1: 5}, {6: 9})
    )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, tmp_path, many_blocks, order):
    train_texts = [*zipf_texts(150, 1), *EDGE_CASE_TEXTS, *["always the same end"] * 9]
    KatzModel.fit(
        make_documents(spark, [(1, text) for text in train_texts]), str(tmp_path), order
    )
    texts = [
        *zipf_texts(40, 2),
        *train_texts[-30:],
        "always the same start",
        "w1 " * 20_000,
    ]
    rows = [*enumerate(texts), (None, texts[0]), (1, texts[1])]
    scored = (
        KatzModel.load(spark, str(tmp_path))
        .score(make_documents(spark, rows))
        .collect()
    )

    reference = ReferenceKatz(train_texts, order)
    text_by_id = dict(rows)
    assert len(scored) == len(rows)
    for row in scored:
        assert row.n_tokens == len(lower_words(text_by_id[row.doc_id])) + 1
        assert row.score == pytest.approx(
            reference.score(text_by_id[row.doc_id]), rel=1e-9
        )
    vocabulary = [*reference.followers[()], "never seen"]
    for context in [
        *list(reference.followers)[:40],
        ("the", "same")[3 - order :],
        ("never", "seen")[3 - order :],
    ]:
        assert sum(
            reference.probability(context, word) for word in vocabulary
        ) == pytest.approx(1)


def test_fit_and_score_matches_reference_model(spark, tmp_path, many_blocks):
    texts = [
        *zipf_texts(150, 3),
        *EDGE_CASE_TEXTS,
        *["seen only here"] * 2,
        *["always the same end"] * 9,
    ]
    docs = make_documents(spark, enumerate(texts))
    _, scored = KatzModel.fit_and_score(docs, docs["doc_id"] % 2 == 0, str(tmp_path))
    reference = ReferenceKatz(texts[::2], 3)
    expected = dict(enumerate(map(reference.score, texts)))
    assert {row.doc_id: row.score for row in scored.collect()} == pytest.approx(
        expected, rel=1e-9
    )


def test_empty_tables(spark, tmp_path):
    model = KatzModel.fit(make_documents(spark, []), str(tmp_path), order=2)
    assert model.score(make_documents(spark, [(1, "a b")])).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert model.score(make_documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="new folder"):
        KatzModel.fit(make_documents(spark, []), str(tmp_path))
