import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest
from insightmill.llm.digest_index import DigestIndex
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    make_documents,
)
from tests.support import assert_rows, data_files, make_df, explain_plan

RESULT_COLUMNS = ("doc_id", "keep_id", "kept")


@pytest.fixture
def index(spark, tmp_path) -> DigestIndex:
    return DigestIndex(spark, str(tmp_path / "digest index"), buckets=4)


def test_digests_normalize_only_whitespace(spark, index):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a\tb",
        "a \r\n b",
        " a b",
        "A b",
        "word " * 200_000,
    ]
    normalized = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    expected = [
        (
            doc_id,
            hashlib.sha256(text.encode()).digest(),
            normalized.index(text),
            normalized.index(text) == doc_id,
        )
        for doc_id, text in enumerate(normalized)
    ]
    result_df = index.add(make_documents(spark, enumerate(texts)))
    assert_rows(result_df.drop("text_hash"), expected)
    assert_no_python_udfs(result_df)


def test_existing_entries_take_precedence_and_add_is_idempotent(
    spark, tmp_path, either_join
):
    DigestIndex(spark, str(tmp_path), buckets=4).add(
        make_documents(spark, [(5, "old"), (6, "other")])
    )
    files_before = data_files(str(tmp_path))
    reopened_index = DigestIndex(spark, str(tmp_path))
    batch_df = make_documents(spark, [(1, "old"), (8, "new"), (7, "new")])
    for _ in range(2):
        assert_rows(
            reopened_index.add(batch_df).select(*RESULT_COLUMNS),
            [(1, 5, False), (7, 7, True), (8, 7, False)],
        )
        assert_rows(reopened_index.entries().select("keep_id"), [(5,), (6,), (7,)])
    assert files_before < data_files(str(tmp_path))
    with pytest.raises(ValueError, match="4 buckets"):
        DigestIndex(spark, str(tmp_path), buckets=5)


def test_index_is_sorted_and_joined_without_shuffle(spark, index, tmp_path):
    index.add(
        make_documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(200)])
    )
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist() for path in data_files(str(tmp_path))
    ]
    assert len(digests_per_file) == 4 and all(
        digests == sorted(digests) for digests in digests_per_file
    )

    plan = explain_plan(
        index.unseen(make_df(spark, "digest binary, keep_id bigint", [(b"x", 1)]))
    )
    assert re.search(r"SortMergeJoin .*LeftAnti", plan) and "Bucketed: true" in plan
    assert not re.search(r"(?m)^ *\+- Exchange", plan)


def test_keeps_one_full_row_per_text_with_duplicate_rows_and_null_ids(
    spark, index, either_join
):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (None, "b"),
        (None, "c"),
        (None, "c"),
        (3, None),
        (4, ""),
        (5, "d"),
    ]
    expected = [(1, "a"), (2, "b"), (None, "c"), (3, None), (5, "d")]
    assert_rows(
        index.drop_copies(make_documents(spark, rows)),
        [(*row, *CONFLICTING_COLUMNS) for row in expected],
    )


def test_handles_empty_batch(spark, index):
    assert (
        index.drop_copies(make_documents(spark, [])).count()
        == index.entries().count()
        == 0
    )
