import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from insightmill.llm.repeated_passages import (
    count_min_estimates,
    remove_repeated_passages,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text, words
from tests.support import assert_rows


def reference_passage_removal(rows, window: int) -> list[tuple]:
    def ngrams(text):
        tokens = words(text)
        return [
            tuple(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        ]

    ngram_counts = Counter(ngram for _, text in rows for ngram in ngrams(text))
    results = []
    for doc_id, text in rows:
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams(text))
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        spans = [
            list(span)
            for is_removed, span in groupby(
                range(len(words(text))), removed.__contains__
            )
            if is_removed
        ]
        cleaned_text = " ".join(
            word for i, word in enumerate(words(text)) if i not in removed
        )
        results.append(
            (
                doc_id,
                len(words(text)),
                len(removed),
                cleaned_text,
                [(span[0], span[-1] + 1) for span in spans],
            )
        )
    return results


@pytest.mark.parametrize(
    "window, counters_per_window", [(1, 4), (6, 4), (6, 0.01), (35, 4)]
)
def test_removal_matches_brute_force_for_any_sketch_size(
    spark, many_blocks, window, counters_per_window
):
    rng = random.Random(window)
    passages = [
        random_text(rng, length)
        for length in (window - 1, window, window + 1, 3 * window)
    ]
    texts = [
        "\n".join(
            rng.choice([*passages, random_text(rng, rng.randint(0, 9))])
            for _ in range(3)
        )
        + f" {random_text(rng, 5)} {passages[0]} {random_text(rng, 5)}"
        for _ in range(40)
    ]
    repeated_text = random_text(rng, window)
    tokens = words(random_text(rng, window + 1))
    texts += [
        *EDGE_CASE_TEXTS,
        f"{repeated_text} and {repeated_text}",
        "echo " * (window + 1),
        " ".join(tokens),
        " ".join(tokens[:-1]).upper(),
    ]
    duplicate_row = (500, random_text(rng, 60))
    rows = [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (None, passages[3]),
        (0, random_text(rng, 8_000)),
    ]
    result = remove_repeated_passages(
        make_documents(spark, rows), window, counters_per_window=counters_per_window
    )
    assert_rows(result, reference_passage_removal(rows, window))


def test_count_min_sketch_never_underestimates_and_rarely_overestimates():
    hashes = np.random.default_rng(1).integers(0, 2**24, 100_000)
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    estimates = count_min_estimates(
        hashes[None], np.ones_like(hashes), depth=3, counters_per_code=4
    )
    assert (estimates[counts[inverse] > 1] == 2).all()
    assert (estimates[counts[inverse] == 1] == 2).mean() < 0.02


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert_rows(
        remove_repeated_passages(make_documents(spark, rows)),
        reference_passage_removal(rows, 35),
    )
