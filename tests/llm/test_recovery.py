"""Tests that corpus jobs return the same rows when Spark recomputes lost shuffle output."""

import pytest
from insightmill.llm.byte_bpe import ByteBpe
from insightmill.llm.token_ledger import (
    TokenLedger,
    count_tokens,
    deletion_delta,
    word_count,
)
from insightmill.sources.datasets import read_table
from tests.outages import losing_shuffle_output
from tests.support import assert_rows


def test_token_totals_unchanged_after_shuffle_output_loss(spark, data_root, tmp_path):
    counts = count_tokens(
        read_table(spark, str(data_root / "sf0.001"), "documents"),
        {"words": word_count},
    )
    baseline_ledger, recovered_ledger = (
        TokenLedger(spark, str(tmp_path / name), 2)
        for name in ("undisturbed", "disturbed")
    )
    baseline_ledger.commit("all", counts)
    with losing_shuffle_output(spark):
        for batch_id, delta in enumerate([counts, counts, deletion_delta(counts)]):
            recovered_ledger.commit(f"batch {batch_id}", delta)
    assert_rows(recovered_ledger.totals(), baseline_ledger.totals())


def test_chunked_encoding_unchanged_after_shuffle_output_loss(spark, data_root):
    docs = read_table(spark, str(data_root / "sf0.001"), "documents")
    tokenizer = ByteBpe(spark)
    expected = tokenizer.encode(docs).collect()
    with losing_shuffle_output(spark):
        assert_rows(tokenizer.encode(docs, chunk_chars=1_024), expected)
