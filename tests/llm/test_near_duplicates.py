import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from insightmill.llm import prefix_filter
from insightmill.llm.min_max_hash import MinMaxHasher
from insightmill.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    lower_words,
    random_text,
)
from tests.support import assert_rows, make_df


def shingles(text) -> set[tuple]:
    tokens = lower_words(text)
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def similar_pairs(sets: dict[int, set]) -> set[tuple[int, int]]:
    candidates = (
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if sets[a] and 0.7 < len(sets[b]) / len(sets[a]) < 1.4
    )
    return {
        (a, b)
        for a, b in candidates
        if 175 * len(sets[a] & sets[b]) >= 75 * (len(sets[a]) + len(sets[b]))
    }


def reference_groups(rows) -> list[tuple]:
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in sets}
    for first, second in similar_pairs(sets):
        if groups[first] is not groups[second]:
            groups.update(
                dict.fromkeys(merged := groups[first] | groups[second], merged)
            )
    return [
        (doc_id, len(sets[doc_id]), min(group), min(group) == doc_id)
        for doc_id, group in groups.items()
    ]


def edge_case_texts() -> list[str]:
    """Return a chain of overlapping texts, variants near the similarity threshold, and texts with a long shared prefix."""
    rng = random.Random(1)
    chain_words, original, prefix = (
        random_text(rng, length).split() for length in (300, 100, 60)
    )
    chain = [" ".join(chain_words[start : start + 70]) for start in range(0, 230, 9)]
    variants = [
        " ".join(w if rng.random() > 0.02 else random_text(rng, 1) for w in original)
        for _ in range(60)
    ]
    shared_prefix = [
        " ".join(prefix) + " " + random_text(rng, rng.randint(6, 40)) for _ in range(60)
    ]
    exactly_at_threshold = [
        "a b c d e f g",
        "A b c d e f g h",
        "p q r s t u",
        "p q r s t u v",
    ]
    return [
        *chain,
        *variants,
        *shared_prefix,
        *exactly_at_threshold,
        "few words",
        "FEW\twords",
        "few words more",
        *EDGE_CASE_TEXTS,
    ]


def test_groups_match_all_pairs_reference(spark, many_blocks, either_join):
    texts = edge_case_texts()
    rows = list(
        zip(random.Random(2).sample(range(-50, 1000), len(texts)), texts, strict=True)
    )
    assert_rows(
        find_near_duplicate_groups(make_documents(spark, rows)).drop("text_hash"),
        reference_groups(rows),
    )


def test_prefix_filter_has_full_recall_and_few_false_positives(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(prefix_filter, "_SETS_PER_PIECE", 7)
    texts = [text for text in edge_case_texts() if lower_words(text)]
    rows = [
        (node, node // 3, hashes.tobytes())
        for node, hashes in enumerate(MinMaxHasher().shingle_sets(pa.array(texts)))
    ]
    sets_df = make_df(spark, "node bigint, component bigint, shingles binary", rows)
    candidates = {
        tuple(sorted(pair))
        for pair in prefix_filter.find_candidate_pairs(
            sets_df, 75, str(tmp_path)
        ).collect()
    }
    expected = {
        (a, b)
        for a, b in similar_pairs(dict(enumerate(map(shingles, texts))))
        if a // 3 != b // 3
    }
    assert expected <= candidates and len(candidates) < 3 * len(expected)


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    hashes = np.random.default_rng(1).integers(0, 2**63, (400, 100)).astype(np.uint64)
    hasher = MinMaxHasher()
    matches = hasher.signatures(list(hashes[:, :80])) == hasher.signatures(
        list(hashes[:, 20:])
    )
    assert matches.shape == (400, 128)
    assert [matches[:, :64].mean(), matches[:, 64:].mean()] == pytest.approx(
        [0.6, 0.6], abs=0.01
    )
    assert matches.mean(axis=1).var() < 1.15 * 0.6 * 0.4 / 128


def test_keeps_one_full_row_per_group_with_duplicate_rows_and_null_ids(spark):
    first, second, third = (random_text(random.Random(seed), 80) for seed in range(3))
    expected = [(1, first), (2, second), (None, third), (3, None), (4, "")]
    rows = [
        *expected,
        (1, first),
        (2, first + " more"),
        (None, second + " more"),
        (None, third),
        (3, None),
    ]
    assert_rows(
        drop_near_duplicates(make_documents(spark, rows)),
        [(*row, *CONFLICTING_COLUMNS) for row in expected],
    )


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0
