import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import length, lit

from insightmill.llm.byte_bpe import ByteBpe
from insightmill.llm.token_ledger import (
    TokenLedger,
    count_tokens,
    deletion_delta,
    revision_delta,
    word_count,
)
from insightmill.sources import files
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, words
from tests.support import assert_rows, make_df, explain_plan

TOKENIZERS = {"words": word_count, "characters": length}


def counts(spark, rows, tokenizers=TOKENIZERS):
    docs = make_df(spark, "source string, lang string, text string", rows)
    return count_tokens(
        docs.withColumns({"doc_id": lit(None), "n_tokens": lit("clash")}), tokenizers
    )


def reference_counts(rows) -> list[tuple]:
    totals = defaultdict(int)
    for source, lang, text in rows:
        for version, tokens in (("words", words(text)), ("characters", text or "")):
            totals[source, lang, version] += np.array(
                [1, len(tokens), len((text or "").encode())]
            )
    return [(*key, *metrics.tolist()) for key, metrics in totals.items()]


@pytest.mark.parametrize("fold_every", [2, 16])
def test_totals_apply_each_delta_exactly_once(spark, tmp_path, fold_every):
    rng = random.Random(1)

    def make_rows(texts):
        return [
            (rng.choice(["web", "books", None]), rng.choice(["en", None]), text)
            for text in texts
        ]

    initial = (
        make_rows(
            [
                *EDGE_CASE_TEXTS,
                "word " * 100_000,
                *(random_text(rng, size) for size in range(20)),
            ]
        )
        * 2
    )
    revised = make_rows(random_text(rng, size) for size in range(8))
    to_delete = [("gone", "fr", "soon deleted")]
    steps = [
        (counts(spark, initial + to_delete), initial + to_delete),
        (
            revision_delta(counts(spark, initial[:8]), counts(spark, revised)),
            revised + initial[8:] + to_delete,
        ),
        (counts(spark, []), revised + initial[8:] + to_delete),
        (
            deletion_delta(counts(spark, initial[8:20])),
            revised + initial[20:] + to_delete,
        ),
        (deletion_delta(counts(spark, to_delete)), revised + initial[20:]),
    ]
    for batch_id, (delta_df, corpus) in enumerate(steps):
        ledger = TokenLedger(spark, str(tmp_path), fold_every)
        assert ledger.commit(f"batch/{batch_id}", delta_df)
        assert not ledger.commit(f"batch/{batch_id}", delta_df) and not ledger.commit(
            "batch/0", steps[0][0]
        )
        assert_rows(ledger.totals(), reference_counts(corpus))


def test_commit_can_be_retried_after_marker_write_fails(spark, tmp_path, monkeypatch):
    ledger = TokenLedger(spark, str(tmp_path))
    rows = [("web", "en", "two words")]

    def failing_write(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(files, "write_new", failing_write)
        ledger.commit("only", counts(spark, rows))
    assert ledger.totals().count() == 0
    assert ledger.commit("only", counts(spark, rows))
    assert_rows(ledger.totals(), reference_counts(rows))


def test_each_text_is_tokenized_once(spark):
    counts_df = counts(
        spark, [("web", "en", "two words")], {"bpe": ByteBpe(spark).count}
    )
    assert (
        explain_plan(counts_df).count("ArrowEvalPython") == 1
        and counts_df.first().n_tokens == 2
    )
