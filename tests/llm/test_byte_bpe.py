import base64
import hashlib
import os
import random
import sys
from itertools import batched
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from insightmill.llm.byte_bpe import (
    DEFAULT_RANKS_FILE,
    SPLIT_PATTERN,
    ByteBpe,
    pre_tokens,
)
from insightmill.llm.vocabulary import Vocabulary, merge_bytes
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text
from tests.support import assert_rows, make_df


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_RANKS_FILE)
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def vocabulary(ranks) -> Vocabulary:
    return Vocabulary(ranks)


@pytest.fixture(scope="module")
def tokenizer(spark) -> ByteBpe:
    return ByteBpe(spark)


@settings(deadline=None, max_examples=300)
@given(
    pieces=st.lists(
        st.text("aehnrstéß日", min_size=1, max_size=60)
        | st.text("=-.!", min_size=1, max_size=200)
    )
)
def test_scalar_and_vectorized_merges_match_tiktoken(
    ranks, vocabulary, expected_ids, pieces
):
    expected = list(map(expected_ids, pieces))
    assert [merge_bytes(piece.encode(), ranks) for piece in pieces] == expected
    assert vocabulary.encode([[piece] for piece in pieces]).to_pylist() == expected


def test_tied_pairs_merge_left_to_right_at_every_length(vocabulary, expected_ids):
    pieces = [
        (unit * 90)[:length]
        for unit in ("a", "ab", "0", "=", "é")
        for length in range(1, 90)
    ]
    assert vocabulary.encode([[piece] for piece in pieces]).to_pylist() == list(
        map(expected_ids, pieces)
    )


def test_piece_in_vocabulary_encodes_without_intermediate_merges():
    vocabulary = Vocabulary(
        {bytes([byte]): byte for byte in range(256)} | {b"abc": 300}
    )
    assert vocabulary.encode([["abc", "abcd"], []]).to_pylist() == [[300, *b"abcd"], []]


def test_pre_tokenization_matches_tiktoken_for_every_code_point(
    vocabulary, expected_ids
):
    characters = (
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    # An apostrophe that follows a symbol does not start a contraction.
    texts = [
        "".join(f"{character}'s " for character in batch)
        for batch in batched(characters, 128)
    ]
    for batch in batched(texts, 500):
        encoded = vocabulary.encode(list(map(pre_tokens, batch))).to_pylist()
        assert not [
            text
            for text, ids in zip(batch, encoded, strict=True)
            if ids != expected_ids(text)
        ]


@pytest.mark.parametrize(
    "chunk_chars, overlap_chars", [(3, 3), (7, 4), (16, 9), (32_768, 256)]
)
def test_chunked_encoding_matches_single_pass(
    spark, tokenizer, expected_ids, chunk_chars, overlap_chars
):
    rng = random.Random(chunk_chars)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "'",
        "'ll",
        "'s",
        "l",
        "re",
        "ab",
        "é",
        "😀",
        "12",
        "!",
        " ",
        "z" * 30,
    ]
    fragments += ["\ua7ce", "\U00011de0"]
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        *("".join(rng.choices(fragments, k=40)) for _ in range(300)),
    ]
    rows = [
        *enumerate(texts),
        (None, texts[-1]),
        (None, texts[-2]),
        (7, texts[-3]),
        (7, texts[-3]),
    ]
    result_df = tokenizer.decode(
        tokenizer.encode(make_documents(spark, rows), chunk_chars, overlap_chars)
    )
    assert_rows(
        result_df,
        [(doc_id, expected_ids(text), (text or "").encode()) for doc_id, text in rows],
    )


def test_handles_very_long_texts_and_pre_tokens(spark, tokenizer, expected_ids):
    texts = [
        random_text(random.Random(2), 60_000),
        "a😀" * 40_000,
        "start " + "ab" * 35_000 + " end",
    ]
    docs_df = make_documents(spark, enumerate(texts))
    assert_rows(tokenizer.encode(docs_df), enumerate(map(expected_ids, texts)))
    assert_rows(
        docs_df.select(tokenizer.count(docs_df["text"])),
        [(len(expected_ids(text)),) for text in texts],
    )


def test_decode_returns_raw_bytes_or_null(spark, tokenizer, ranks):
    partial_utf8_id = ranks[b"\xc3"]
    id_lists = [[partial_utf8_id], [], None, [-1], [10**6], [len(ranks)], [None]]
    encoded_df = make_df(
        spark, "ids array<int>, decoded int", [(ids, 1) for ids in id_lists]
    )
    assert_rows(
        tokenizer.decode(encoded_df),
        zip(id_lists, [b"\xc3", b"", None, None, None, None, None], strict=True),
    )


def test_handles_empty_input_and_rejects_insufficient_overlap(spark, tokenizer):
    assert tokenizer.decode(tokenizer.encode(make_documents(spark, []))).count() == 0
    with pytest.raises(ValueError, match="overlap_chars"):
        tokenizer.encode(make_documents(spark, []), 10, 2)
