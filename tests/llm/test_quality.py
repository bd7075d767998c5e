"""Tests for text statistics, the decision list and the discriminant classifier. Low-quality texts are synthetic."""

import random
import unicodedata
import zlib
from collections import Counter

import numpy as np
import pytest
from insightmill.llm.decision_list import (
    DecisionList,
    _find_best_condition,
    fit_sequential_covering,
    drop_rejected,
    apply_rules,
    learn_rules,
)
from insightmill.llm.discriminant import extract_features, fit_discriminant
from insightmill.llm.statistics import FEATURES, with_statistics
from insightmill.sources.datasets import read_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    words,
)
from tests.support import assert_rows, make_df

LABELS_DDL = "doc_id bigint, quality int"


def reference_counts(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[start : start + 3]) for start in range(len(tokens) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def labelled_corpus(count: int, seed: int) -> list[tuple[int, str, int]]:
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        text = random_text(rng, rng.randint(60, 120))
        corrupted = {0: text.upper(), 1: text.replace(" ", "## ")}.get(doc_id % 6)
        rows.append((doc_id, corrupted or text, int(corrupted is None)))
    return rows


def test_statistics_match_reference_counts(spark):
    rng = random.Random(1)
    noise = [
        "".join(rng.choices(["a", "b", "<", " ", " ", "\n", "\r\n"], k=size))
        for size in range(80)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *noise,
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "same " * 100_000,
    ]
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    result = with_statistics(make_documents(spark, enumerate(texts))).select(
        "document.doc_id", *count_cols
    )
    assert_rows(
        result, [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)]
    )


def reference_features(text: str | None) -> dict[str, float]:
    n_words, word_chars, symbols, duplicate_lines, repeated_words = reference_counts(
        text
    )
    categories = [
        unicodedata.category(character) for word in words(text) for character in word
    ]
    n_lines = max(sum(bool(words(line)) for line in (text or "").split("\n")), 1)
    return {
        "n_words": n_words,
        "mean_word_length": word_chars / max(n_words, 1),
        "words_per_line": n_words / n_lines,
        "symbol_share": symbols / max(word_chars, 1),
        "upper_case_share": categories.count("Lu") / max(word_chars, 1),
        "punctuation_share": sum(category[0] not in "LMN" for category in categories)
        / max(word_chars, 1),
        "duplicate_line_share": duplicate_lines / n_lines,
        "repeated_word_share": repeated_words / max(n_words, 1),
        "distinct_word_share": len(set(words(text))) / max(n_words, 1),
    }


def test_features_match_reference_values(spark):
    rng, alphabet = random.Random(1), "aAbÉßΩǅ𝐀中7٣½́ .¿#😀   \t\n\n"
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(alphabet, k=size)) for size in range(120)),
    ]
    rows = (
        with_statistics(make_documents(spark, enumerate(texts)))
        .select("document.doc_id", *FEATURES)
        .collect()
    )
    actual = {row.doc_id: {name: row[name] for name in FEATURES} for row in rows}
    assert actual == {
        doc_id: pytest.approx(reference_features(text))
        for doc_id, text in enumerate(texts)
    }


def test_sequential_covering_learns_conjunction_and_ignores_label_noise():
    rng = np.random.default_rng(1)
    examples = rng.random((6_000, len(FEATURES)))
    true_labels = (examples[:, 1] > 0.9) | (
        (examples[:, 2] <= 0.3) & (examples[:, 4] > 0.6)
    )
    noise_mask = rng.random(len(true_labels)) < 0.03
    rules = fit_sequential_covering(examples, true_labels ^ noise_mask).rules
    rejected = np.any(
        [
            np.all([condition.holds(examples) for condition in rule], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert (rejected == true_labels).mean() > 0.99 and sum(map(len, rules)) <= 6
    assert fit_sequential_covering(examples, noise_mask) == DecisionList(())
    assert fit_sequential_covering(np.ones_like(examples), true_labels) == DecisionList(
        ()
    )


@pytest.mark.parametrize("seed", range(5))
def test_best_condition_matches_exhaustive_threshold_search(seed):
    rng = np.random.default_rng(seed)
    examples = rng.integers(0, 9, (60, len(FEATURES))).astype(float)
    is_bad = rng.random(60) < 0.3

    def foil_gain(covered: np.ndarray) -> float:
        return (
            is_bad[covered].sum() * np.log2(is_bad[covered].mean() / is_bad.mean())
            if is_bad[covered].any()
            else 0.0
        )

    masks = (
        mask
        for column in examples.T
        for threshold in range(9)
        for mask in (column <= threshold, column > threshold)
    )
    assert foil_gain(
        _find_best_condition(examples, is_bad).holds(examples)
    ) == pytest.approx(max(map(foil_gain, masks)))


def test_rules_are_accurate_on_holdout_labels(spark, data_dir):
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    predictions = apply_rules(
        docs, learn_rules(docs, labels.where("doc_id % 3 > 0"))
    ).where("NOT base_failed")
    holdout = (
        predictions.select("document.doc_id", "kept")
        .join(labels.where("doc_id % 3 = 0"), "doc_id")
        .collect()
    )
    assert (
        len({row.quality for row in holdout}) == 2
        and np.mean([row.kept == row.quality for row in holdout]) > 0.95
    )


def test_learned_rules_reject_unseen_low_quality_docs_and_preserve_columns(spark):
    train_rows = labelled_corpus(120, 1)
    test_rows = labelled_corpus(60, 2)
    labels = make_df(
        spark,
        LABELS_DDL,
        [
            *((doc_id, label) for doc_id, _, label in train_rows),
            (None, 0),
            (3, None),
            (999, 0),
        ],
    )
    rules = learn_rules(
        make_documents(spark, [row[:2] for row in train_rows * 2]), labels
    )
    good_rows = [row[:2] for row in test_rows if row[2]]
    edge_case_rows = [good_rows[0], (None, good_rows[1][1])]
    rows = [
        *(row[:2] for row in test_rows),
        *edge_case_rows,
        *enumerate(EDGE_CASE_TEXTS, 100),
    ]
    assert_rows(
        drop_rejected(make_documents(spark, rows), rules),
        [(*row, *CONFLICTING_COLUMNS) for row in good_rows + edge_case_rows],
    )


def test_only_base_rules_apply_without_training_data(spark):
    rules = learn_rules(make_documents(spark, []), make_df(spark, LABELS_DDL, []))
    fifty_words = [f"w{i}" for i in range(50)]
    texts = [
        " ".join(fifty_words),
        " ".join(fifty_words[1:]),
        " ".join(fifty_words + ["x"] * 50),
        " ".join(fifty_words + ["x"] * 51),
        None,
    ]
    predictions = apply_rules(make_documents(spark, enumerate(texts)), rules).select(
        "document.doc_id", "kept"
    )
    assert_rows(predictions, enumerate([True, False, True, False, False]))
    assert drop_rejected(make_documents(spark, []), rules).count() == 0


def test_discriminant_scores_match_gaussian_posteriors(spark):
    rng = np.random.default_rng(2)
    n_features = len(FEATURES)
    groups = [
        rng.normal(0.3, 1.2, (40, n_features)),
        rng.normal(0, 1, (90, n_features)),
    ]
    points = np.vstack(groups)
    features_df = make_df(
        spark, "doc_id bigint, features array<double>", enumerate(points.tolist())
    )
    labels = make_df(
        spark, LABELS_DDL, [(doc_id, int(doc_id >= 40)) for doc_id in range(130)] * 2
    )

    class_covariances = [np.cov(group.T, bias=True) for group in groups]
    pooled = (40 * class_covariances[0] + 90 * class_covariances[1]) / 130
    variances = points.var(axis=0)
    densities = []
    for group, covariance in zip(groups, class_covariances, strict=True):
        blended = 0.8 * covariance + 0.2 * pooled
        shrunk = 0.7 * blended + (
            0.3 * np.mean(np.diag(blended) / variances) + 1e-3
        ) * np.diag(variances)
        centred = points - group.mean(axis=0)
        distances = np.einsum("ni,ij,nj->n", centred, np.linalg.inv(shrunk), centred)
        densities.append(
            len(group) * np.exp(-distances / 2) / np.sqrt(np.linalg.det(shrunk))
        )

    scores = (
        fit_discriminant(features_df, labels, pooling=0.2, shrinkage=0.3)
        .score(features_df)
        .orderBy("doc_id")
    )
    assert [row.score for row in scores.collect()] == pytest.approx(
        densities[1] / sum(densities)
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(0, 1), (1, 1)], [(0, 0), (3, 1)], [(0, 0), (1, 1), (None, 1), (2, None)]],
)
def test_scores_are_valid_probabilities_with_few_labels_and_edge_case_rows(
    spark, labels
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (50, "word " * 50_000),
    ]
    features_df = extract_features(make_documents(spark, rows))
    model = fit_discriminant(features_df, make_df(spark, LABELS_DDL, labels))
    scores = [row.score for row in model.score(features_df).collect()]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert model.score(extract_features(make_documents(spark, []))).count() == 0
