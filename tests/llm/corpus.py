"""Small corpora and helpers shared by the tests. All texts are synthetic."""

import base64
import os
import random
import re
import string
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_df, explain_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  padded  words\n",
    "no\u00a0break\u2003em\x85next\x1cline",
    "ÉCOLE École école İ ß ǅ",
    "nul\x00inside \x00 nul\x00",
    "😀 a😀b😀c 日本語のテキスト",
    "x" * 5_000 + " " + "x" * 4_999 + "y",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block digest document ids kept label n_words rate row rows score words".split()
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return words((text or "").translate(_LOWER))


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def make_documents(spark, rows) -> DataFrame:
    """Build a multi-partition `(doc_id, text)` DataFrame with extra columns that collide with internal names."""
    df = make_df(spark, "doc_id bigint, text string", list(rows)).repartition(3)
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(data_dir) / f"{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns), strict=True))


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|InArrow", explain_plan(df))


def read_tokenizer_file(name: str) -> bytes:
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_bytes()


@cache
def _library(name: str):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_proto=read_tokenizer_file(name)
        )
    tokenizer = tokenizers.Tokenizer.from_buffer(read_tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(name: str, text: str) -> list[int]:
    """Encode the full text with the tokenizer's reference implementation."""
    tokenizer = _library(name)
    return (
        tokenizer.encode(text)
        if name.endswith(".model")
        else tokenizer.encode(text, add_special_tokens=False).ids
    )


@cache
def token_bytes(name: str) -> list[bytes]:
    """Return the bytes of each token ID. For a byte-level tokenizer, they are read from its ranks file."""
    if name.endswith(".json"):
        return [
            base64.b64decode(line.split()[0])
            for line in read_tokenizer_file(f"{name[:-5]}.tiktoken").splitlines()
        ]
    pieces = _library(name).id_to_piece(list(range(_library(name).get_piece_size())))
    return [
        (
            bytes.fromhex(p[3:5])
            if re.fullmatch("<0x..>", p)
            else p.replace("▁", " ").encode()
        )
        for p in pieces
    ]
