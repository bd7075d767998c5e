import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from insightmill.llm import domains
from insightmill.llm.domains import DomainClassifier
from insightmill.llm.mixing import fit_mixture
from insightmill.operators.execution import written
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    make_documents,
    random_text,
    words,
)
from tests.support import assert_rows, make_df

LETTERS = {"early": "abc", "late": "xyz"}
EQUAL_WEIGHTS = {"common": 1, "rare": 1}
PROFILE_DDL = "doc_id bigint, source string, text_hash bigint, n_rows bigint, n_tokens bigint, posteriors array<double>"


@pytest.fixture(scope="module")
def classifier(spark) -> DomainClassifier:
    rng = random.Random(1)
    examples = [
        (random_text(rng, 200, letters), domain)
        for domain, letters in LETTERS.items()
        for _ in range(5)
    ]
    return DomainClassifier.fit(
        make_df(
            spark,
            "text string, label string",
            [*examples, (None, "silent"), ("abc", None)],
        )
    )


@pytest.fixture(scope="module")
def soft_profiles(spark):
    rng = np.random.default_rng(1)
    posteriors = rng.dirichlet([0.9, 0.4, 0.3], 3_000)
    token_counts = rng.integers(0, 500, 3_000)
    sources = ["hot", "hot", "hot", "it's", None] * 600
    rows = zip(
        range(3_000),
        sources,
        range(3_000),
        [1] * 3_000,
        token_counts.tolist(),
        posteriors.tolist(),
        strict=True,
    )
    profiles = written(make_df(spark, PROFILE_DDL, rows))
    return profiles, ["a", "b", "c"]


def weights(spark, by_domain: dict, by_source: dict | None = None):
    weights_by_kind = {"domain": by_domain, "source": by_source or {}}
    rows = [
        (kind, *entry)
        for kind, group_weights in weights_by_kind.items()
        for entry in group_weights.items()
    ]
    return make_df(spark, "kind string, name string, weight double", rows)


def expected(mixture, kind: str) -> dict:
    return {
        row.name: row.expected for row in mixture.groups.collect() if row.kind == kind
    }


def test_posteriors_distinguish_single_domain_and_mixed_texts(spark, classifier):
    rows = [
        (1, "ab ca bb " * 30),
        (2, "xy zx yy " * 30),
        (4, None),
        *((doc_id, "ab ca xy zx") for doc_id in (3, 3, 5)),
    ]
    profiles = classifier.profile(
        make_documents(spark, rows).withColumn("source", lit(None))
    )
    by_id = {row.doc_id: row for row in profiles.collect()}
    assert classifier.domains == ("early", "late")
    assert (
        by_id[1].posteriors[0] > 0.99
        and by_id[2].posteriors[1] > 0.99
        and 0.2 < by_id[3].posteriors[0] < 0.8
    )
    assert (by_id[4].n_tokens, by_id[4].posteriors) == (0, [0.5, 0.5])
    assert (by_id[3].n_rows, by_id[3].n_tokens, by_id[3].posteriors) == (
        2,
        4,
        pytest.approx(by_id[5].posteriors),
    )
    assert_no_python_udfs(profiles)


def test_multi_pass_posteriors_match_dense_classifier(spark, monkeypatch):
    monkeypatch.setattr(domains, "DOMAINS_PER_PASS", 2)
    rng = random.Random(2)
    examples = [
        (random_text(rng, 50 * n, letters), letters)
        for n, letters in enumerate(["ab", "abc", "bc"], 1)
    ]
    texts = [*(random_text(rng, 9, "abc") for _ in range(20)), "", "unseen"]
    vocabulary = sorted(
        {word for text in (*texts, *dict(examples)) for word in words(text)}
    )
    feature_index = dict(
        make_df(spark, "w string", zip(vocabulary))
        .selectExpr("w", "pmod(hash(w), 32768)")
        .collect()
    )

    def vectorize(text: str) -> np.ndarray:
        return np.bincount(
            [feature_index[word] for word in words(text)], minlength=2**15
        )

    x_train = np.array([vectorize(text) for text, _ in examples])
    x_test = np.array(list(map(vectorize, texts)))
    log_likelihoods = np.log(
        (x_train + 0.5) / (x_train + 0.5).sum(axis=1, keepdims=True)
    ) * x_train.any(axis=0)
    odds = x_train.sum(axis=1) * np.exp(
        x_test @ log_likelihoods.T / np.sqrt(x_test.sum(axis=1, keepdims=True).clip(1))
    )
    model = DomainClassifier.fit(make_df(spark, "text string, label string", examples))
    profiles = model.profile(
        make_documents(spark, enumerate(texts)).withColumn("source", lit("s"))
    ).orderBy("doc_id")
    assert np.allclose(
        [row.posteriors for row in profiles.collect()],
        odds / odds.sum(axis=1, keepdims=True),
    )


def test_conflicting_targets_converge_to_dense_solver_totals(spark):
    posteriors = [[0.9, 0.1], [0.6, 0.4], [0.7, 0.3], [0.1, 0.9]]
    token_counts = [400, 100, 300, 200]
    sources = "sstt"
    matrix = (
        np.vstack(
            [
                np.transpose(posteriors),
                [[source == name for source in sources] for name in "st"],
            ]
        )
        * token_counts
    )
    targets = np.array([100, 900, 800, 200])
    scale = matrix.sum(axis=1) ** -0.5
    submatrices = (
        matrix[:, columns]
        for size in range(1, 5)
        for columns in combinations(range(4), size)
    )
    totals = (
        sub @ np.linalg.lstsq(sub * scale[:, None], targets * scale)[0].clip(0)
        for sub in submatrices
    )
    best = min(
        totals, key=lambda candidate: np.linalg.norm((candidate - targets) * scale)
    )

    profiles = make_df(
        spark,
        PROFILE_DDL,
        [(n, sources[n], n, 1, token_counts[n], posteriors[n]) for n in range(4)],
    )
    mixture = fit_mixture(
        profiles, "ab", weights(spark, {"a": 1, "b": 9}, {"s": 8, "t": 2})
    )
    assert [
        row.expected for row in mixture.groups.orderBy("kind", "name").collect()
    ] == pytest.approx(best, rel=1e-3)


def test_sampling_rates_meet_both_domain_and_source_targets(spark, soft_profiles):
    target_weights = weights(
        spark, {"a": 1, "b": 1, "c": 2, "absent": 9}, {"hot": 2, "it's": 1, None: 1}
    )
    mixture = fit_mixture(*soft_profiles, target_weights, total_tokens=400_000)
    rows = mixture.with_copies().collect()
    assert all(0 <= row.rate <= 4 and abs(row.n_copies - row.rate) < 1 for row in rows)
    tokens_by_domain = sum(
        row.rate * row.n_tokens * np.array(row.posteriors) for row in rows
    )
    assert tokens_by_domain == pytest.approx([100_000, 100_000, 200_000], rel=0.01)
    assert expected(mixture, "source") == pytest.approx(
        {"hot": 200_000, "it's": 100_000, None: 100_000}, rel=0.01
    )
    assert sum(row.n_copies * row.n_tokens for row in rows) == pytest.approx(
        400_000, rel=0.05
    )


def test_infeasible_target_is_capped_by_max_rate(spark):
    profiles = make_df(
        spark,
        PROFILE_DDL,
        [(1, "s", 1, 1, 900, [1.0, 0.0]), (2, "s", 2, 1, 100, [0.0, 1.0])],
    )
    mixture = fit_mixture(
        profiles, list(EQUAL_WEIGHTS), weights(spark, EQUAL_WEIGHTS), max_rate=2
    )
    assert (
        expected(mixture, "domain") == pytest.approx({"common": 500, "rare": 200})
        and mixture.steps < 5
    )
    with pytest.raises(ValueError, match="negative"):
        fit_mixture(profiles, list(EQUAL_WEIGHTS), weights(spark, {"common": -1}))


def test_rare_source_is_upsampled_to_target_share(spark, data_dir, caplog):
    sizes = {"large": 334, "rare": 1} | {f"usual{i}": 35 for i in range(19)}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [(doc_id, "ab ca xy zx", source) for doc_id, source in enumerate(sources)]
    docs = make_df(spark, "doc_id bigint, text string, source string", rows)
    expected_copies = 1_000 / sum(size**0.5 for size in sizes.values())
    copies = (
        corpus_pipeline.mix_sources(spark, docs, data_dir)
        .where("source = 'rare'")
        .count()
    )
    assert expected_copies > 7 and abs(copies - expected_copies) < 1
    # All texts are identical, so resampling cannot change the language shares and the stage must log the missed target.
    assert "domain 'en' gets" in caplog.text and "source '" not in caplog.text


def test_rare_domain_is_upsampled_to_target(spark, either_join):
    profiles = make_df(
        spark,
        PROFILE_DDL,
        [(1, "s", 1, 1, 999, [1.0, 0.0]), (2, "s", 2, 1, 1, [0.0, 1.0])],
    )
    mixture = fit_mixture(profiles, list(EQUAL_WEIGHTS), weights(spark, EQUAL_WEIGHTS))
    assert expected(mixture, "domain") == pytest.approx({"common": 500, "rare": 500})
    assert mixture.groups.where("missed").isEmpty()


@pytest.mark.parametrize(
    "options, by_source, ending, gets",
    [
        ({"max_rate": 2}, {}, "stalled with rates of at most 2", 200),
        ({"max_steps": 0}, {}, "ran out of steps", 100),
        ({}, {"s": 9, "t": 1}, "stalled", 300),
    ],
)
def test_fit_logs_and_flags_missed_targets(
    spark, caplog, options, by_source, ending, gets
):
    profiles = make_df(
        spark,
        PROFILE_DDL,
        [(1, "s", 1, 1, 900, [1.0, 0.0]), (2, "t", 2, 1, 100, [0.0, 1.0])],
    )
    mixture = fit_mixture(
        profiles,
        list(EQUAL_WEIGHTS),
        weights(spark, EQUAL_WEIGHTS, by_source),
        **options,
    )
    assert (
        ending in caplog.text
        and f"domain 'rare' gets {gets} of 500 tokens" in caplog.text
    )
    assert (
        "domain",
        "rare",
        100,
        500,
        pytest.approx(gets),
        True,
    ) in mixture.groups.collect()


def test_resampling_repeats_and_drops_whole_rows(spark, classifier):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "ab ab"),
        (3, "one"),
        (20, "xy " * 50_000),
    ]
    target_docs = make_documents(spark, rows).withColumn(
        "source", lit(None).cast("string")
    )
    docs = target_docs.union(target_docs.withColumn("source", lit("unwanted")))
    profiles = written(classifier.profile(docs))
    mixture = fit_mixture(profiles, classifier.domains, weights(spark, {}, {None: 1}))
    assert_rows(
        mixture.resample(docs), [(*row, *CONFLICTING_COLUMNS, None) for row in rows * 2]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "some words")]])
def test_resampling_is_noop_without_labels_or_tokens(spark, rows):
    docs = make_documents(spark, rows).withColumn("source", lit("s"))
    profiles = written(
        DomainClassifier.fit(make_df(spark, "text string, label string", [])).profile(
            docs
        )
    )
    mixture = fit_mixture(profiles, [], weights(spark, {"early": 1}, {"s": 1}))
    assert_rows(mixture.resample(docs), docs)
