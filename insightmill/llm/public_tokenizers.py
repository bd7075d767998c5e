"""Wrappers around the `tokenizers` and `sentencepiece` libraries for batch encoding inside Spark tasks.

The libraries take microseconds per word, and most words are repeats. Texts are therefore split at boundaries
that no token can span, each distinct word is encoded once, and each worker caches the token ids.
"""

import os
import re
import unicodedata
from abc import ABC, abstractmethod
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from insightmill.llm.arrow_batches import to_binary_array, to_bytes_and_offsets
from insightmill.sources import files

WORD_CACHE_SIZE = 600_000

_MAX_CACHED_WORD_LENGTH = 64
_WORDS_PER_CALL = 4_096
# Covers the Latin, Greek and Cyrillic letters, none of which combines with another.
_LETTER_CODE_POINT_LIMIT = 0x530
# Serialized protobuf `normalizer_spec { add_dummy_prefix: false }`. Appending it to a model overrides that field.
_NO_LEADING_SPACE = b"\x1a\x02\x18\x00"
_PROBE_TEXT = (
    "Of the  two,\tit's one.\n\nOf the\r\n 12 345 é,  e\u0301 \u00a0 in the end... "
)


def read_tokenizer_file(
    spark: SparkSession, name: str, folder: str | None = None
) -> bytes:
    """Read a tokenizer file from `folder`, which defaults to the local directory in TOKENIZER_DIR."""
    return files.read_bytes(
        spark,
        f"{folder or 'file:' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}",
    )


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: the `distinct` words, each occurrence's dictionary index, and each text's start offset."""

    distinct: list[bytes]
    places: pa.Array
    starts: np.ndarray


def split_into_words(texts: pa.Array, by_words: bool = True) -> EncodedWords:
    """Split before each space or line feed that follows a visible character, and between a letter and `.` or `,`."""
    data, offsets = to_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if by_words:
        space_positions = np.flatnonzero((data == 0x20) | (data == 0x0A))
        prev1, prev2, prev3 = (
            data.take(space_positions - lag, mode="clip") for lag in (1, 2, 3)
        )
        # In UTF-8, all non-ASCII whitespace and the sentencepiece space marker start with byte C2 or E1 to E3.
        is_boundary[
            space_positions[
                (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
            ]
        ] = True
        punct_positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        prev_lower = data.take(punct_positions - 1, mode="clip") | 0x20
        is_boundary[
            punct_positions[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]
        ] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = pc.dictionary_encode(to_binary_array(data, boundaries))
    return EncodedWords(
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices,
        boundaries.searchsorted(offsets),
    )


class PublicTokenizer(ABC):
    """A tokenizer built from its file `content`. Only constructor arguments are pickled; each worker loads its own copy."""

    def __init__(self, content: bytes, *options: object):
        self._content, self._options = content, options
        self._known: dict[bytes, bytes] = {}

    def __reduce__(self) -> tuple:
        return type(self), (self._content, *self._options)

    @abstractmethod
    def encode_each(self, texts: list[str]) -> Iterable[list[int]]:
        """Return the token ids for each text, without adding prefix or suffix tokens."""

    @property
    @abstractmethod
    def spellings(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""

    @cached_property
    def by_words(self) -> bool:
        """Whether per-word encoding gives the same ids on a probe text. If not (e.g. tokens span words), do not split texts."""
        words = split_into_words(pa.array([_PROBE_TEXT]))
        ids_per_word = self.encode_each(
            [words.distinct[index].decode() for index in words.places.to_pylist()]
        )
        return [[token for ids in ids_per_word for token in ids]] == list(
            self.encode_each([_PROBE_TEXT])
        )

    def encode(self, words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the start offset of each word's ids."""
        cache = self._known
        # The oldest entries are the common words. Evict the newest, so the cache can adapt to a change of language.
        if len(cache) > WORD_CACHE_SIZE:
            while len(cache) > WORD_CACHE_SIZE * 3 // 4:
                cache.popitem()
        packed_ids = list(map(cache.get, words.distinct))
        for miss_indices in batched(
            [index for index, ids in enumerate(packed_ids) if ids is None],
            _WORDS_PER_CALL,
        ):
            uncached_words = [words.distinct[index] for index in miss_indices]
            encoded = self.encode_each(
                [word.decode(errors="replace") for word in uncached_words]
            )
            for index, word, ids in zip(
                miss_indices, uncached_words, encoded, strict=True
            ):
                packed_ids[index] = array("I", ids).tobytes()
                if len(word) <= _MAX_CACHED_WORD_LENGTH:
                    cache[word] = packed_ids[index]
        data, offsets = to_bytes_and_offsets(
            pa.array(packed_ids, pa.large_binary()).take(words.places)
        )
        ids = data.view(np.uint32)
        return ids, offsets // ids.itemsize


class JsonTokenizer(PublicTokenizer):
    """A byte-level tokenizer backed by the `tokenizers` library.

    Special token strings in the input are encoded as plain text unless `match_special` is set.
    """

    def __init__(self, content: bytes, match_special: bool = False):
        super().__init__(content, match_special)
        self._match_special = match_special

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        # A task has one core, and the library would otherwise start a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
        tokenizer.encode_special_tokens = not self._match_special
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_each(self, texts: list[str]) -> Iterable[list[int]]:
        can_use_fast_path, translation_table = self._shortcut
        fast_path_mask = list(map(can_use_fast_path, texts))
        tokenize = self._library.model.tokenize
        fallback_ids = self._encode_in_full(
            [
                text
                for text, is_fast in zip(texts, fast_path_mask, strict=True)
                if not is_fast
            ]
        )
        for text, is_fast in zip(texts, fast_path_mask, strict=True):
            yield (
                [token.id for token in tokenize(text.translate(translation_table))]
                if is_fast
                else next(fallback_ids)
            )

    def _encode_in_full(self, texts: list[str]) -> Iterator[list[int]]:
        return (
            encoding.ids
            for encoding in self._library.encode_batch_fast(
                texts, add_special_tokens=False
            )
        )

    @cached_property
    def _shortcut(self) -> tuple[Callable[[str], object], dict[int, str]]:
        """The fast path: a predicate for words that can go directly to the model, and their character translation table.

        Normalization and pre-tokenization take three quarters of the library's time, but on a run of ordinary
        letters they only remap each character. The table is derived from the library and validated with a probe string.
        """
        tokenizer = self._library

        def pre_tokenize(text: str) -> list[str]:
            normalized = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return [
                piece
                for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            ]

        letters = (
            chr(code)
            for code in range(_LETTER_CODE_POINT_LIMIT)
            if unicodedata.category(chr(code)) in ("Lu", "Ll")
        )
        letter_map = {
            letter: pieces[0][1:-1]
            for letter in letters
            if len(pieces := pre_tokenize(f"a{letter}a")) == 1
        }
        whitespace_map = {
            char: pieces[0][:-1]
            for char in " \n"
            if len(pieces := pre_tokenize(f"{char}a")) == 1
        }
        translation_table = str.maketrans(letter_map | whitespace_map)
        probe = "".join([*whitespace_map][:1]) + "".join(letter_map)
        fast_path_ids = [
            token.id
            for token in tokenizer.model.tokenize(probe.translate(translation_table))
        ]
        if not letter_map or [fast_path_ids] != list(self._encode_in_full([probe])):
            return lambda _: False, {}
        return (
            re.compile(
                f"[{''.join(letter_map | whitespace_map)}]?[{''.join(letter_map)}]+"
            ).fullmatch,
            translation_table,
        )

    @cached_property
    def spellings(self) -> pa.Array:
        # Byte-level vocabularies map printable bytes to themselves and the rest, in order, to U+0100 and up.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        non_printable = enumerate(sorted(set(range(0x100)) - set(printable)), 0x100)
        char_to_byte = {
            chr(code): bytes([byte])
            for code, byte in [*zip(printable, printable, strict=True), *non_printable]
        }
        tokens = (
            self._library.id_to_token(token_id) or ""
            for token_id in range(self._library.get_vocab_size())
        )
        token_bytes = [
            b"".join(char_to_byte.get(char) or char.encode() for char in token)
            for token in tokens
        ]
        return pa.array(token_bytes, pa.large_binary())


class SentencePieceTokenizer(PublicTokenizer):
    """A `sentencepiece` model with the dummy prefix disabled. Callers that need a leading space must prepend it."""

    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(
            model_proto=self._content + _NO_LEADING_SPACE
        )

    def encode_each(self, texts: list[str]) -> Iterable[list[int]]:
        return self._library.encode(texts, num_threads=1)

    @cached_property
    def spellings(self) -> pa.Array:
        def token_to_bytes(token_id: int) -> bytes:
            piece = self._library.id_to_piece(token_id)
            return (
                bytes.fromhex(piece[3:5])
                if self._library.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )

        return pa.array(
            map(token_to_bytes, range(self._library.get_piece_size())),
            pa.large_binary(),
        )
