"""Tokenize documents into chunks of token ids that fit a training sequence."""

import json
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dealwright.llm.tasks import Batches, map_batches, portions, utf8
from dealwright.llm.word_cache import WordCache, binary_array
from dealwright.operators.skew import repartition_small_input

_ID = np.dtype("<u4")
_BATCH_BYTES = 2**20

# ``bytes.translate`` tables that each flag a class of bytes. No whitespace starts with any of these UTF-8 lead bytes.
_LETTERS, _WORD_STARTS, _STOPS = (
    bytes(byte in members for byte in range(256))
    for members in (
        ascii_letters.encode(),
        [*ascii_letters.encode(), *range(0xC3, 0xE1), *range(0xE4, 0xF5)],
        b".,",
    )
)

# The pre-tokenizer never splits a matching word, so it can go straight to the BPE merges once mapped to the
# byte-level alphabet, where printable bytes map to themselves and the rest to code points starting at 256.
_LATIN_WORD = re.compile(rb" ?(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++")
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODEPOINT = [
    256 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte
    for byte in range(256)
]


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_token_id: int,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize each ``(doc_id, text)`` row into ``(doc_id, piece, start, length, ids_crc32, ids)`` chunks.

    Documents are encoded without adding special tokens, then ``eos_token_id`` is appended. Documents longer than
    ``max_length`` are split into chunks of that length; only the first chunk may be shorter. ``start`` is the chunk's
    token offset in the document. ``ids`` holds little-endian uint32 values; if ``keep_ids`` is false, only their
    checksum is returned. ``tokenizer_path`` points to a ``tokenizers`` library file, needed only on the driver.

    A null or empty text yields one chunk with just ``eos_token_id``. Null ids and duplicate rows get their own chunks.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    eos_bytes = np.array([eos_token_id], _ID).tobytes()

    def split_into_chunks(doc_id: int | None, ids: bytes) -> Iterator[dict]:
        end_offsets = range(len(ids) // _ID.itemsize, 0, -max_length)[::-1]
        for chunk_idx, (start, stop) in enumerate(pairwise([0, *end_offsets])):
            chunk_bytes = ids[start * _ID.itemsize : stop * _ID.itemsize]
            metadata = {
                "doc_id": doc_id,
                "piece": chunk_idx,
                "start": start,
                "length": stop - start,
            }
            yield metadata | {"ids_crc32": zlib.crc32(chunk_bytes), "ids": chunk_bytes}

    def tokenize_batches(batches: Batches):
        encoder = _get_encoder(definition.value)
        for batch in portions(batches, "text", _BATCH_BYTES):
            encoded = zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())
            )
            yield [
                chunk
                for doc_id, ids in encoded
                for chunk in split_into_chunks(doc_id, ids + eos_bytes)
            ]

    texts = repartition_small_input(
        docs.select(F.col("doc_id").cast("long"), utf8("text"))
    )
    base_schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return map_batches(
        texts,
        tokenize_batches,
        f"{base_schema}, ids binary" if keep_ids else base_schema,
    )


class CachingEncoder:
    """A tokenizer that encodes each distinct word once, which is many times faster on natural-language text.

    A plain byte-level tokenizer always starts a token at the space before a word, at a period or comma after a
    letter, and at a word that starts the line after a period or comma. Texts can therefore be split at these
    boundaries and encoded word by word. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _is_plain_byte_level(json.loads(definition))
        self._merge = self._tokenizer.model.tokenize
        self._cache = WordCache(self._encode_word)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the token ids of each UTF-8 text, packed as little-endian uint32 values."""
        joined = b"".join(texts)
        text_bounds = np.cumsum([0, *map(len, texts)])
        is_boundary = (
            _find_word_boundaries(joined)
            if self._by_words
            else np.zeros(len(joined) + 1, bool)
        )
        # A text's trailing space must not be treated as the prefix of the next text's first word.
        is_boundary[text_bounds - 1] = False
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = binary_array(joined, word_bounds).dictionary_encode()

        _, offsets, ids = (
            self._cache.look_up(words.dictionary).take(words.indices).buffers()
        )
        id_bounds = np.frombuffer(offsets, np.int64)[
            np.searchsorted(word_bounds, text_bounds)
        ]
        return [
            ids[start:stop].to_pybytes() for start, stop in pairwise(id_bounds.tolist())
        ]

    def _encode_word(self, word: bytes) -> bytes:
        if self._by_words and _LATIN_WORD.fullmatch(word):
            ids = [
                token.id
                for token in self._merge(
                    word.decode("latin-1").translate(_BYTE_TO_CODEPOINT)
                )
            ]
        else:
            ids = self._tokenizer.encode(
                word.decode(errors="replace"), add_special_tokens=False
            ).ids
        return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachingEncoder:
    """Return one encoder per worker process, so that its word cache is reused across tasks."""
    return CachingEncoder(definition)


def _find_word_boundaries(text: bytes) -> np.ndarray:
    """Return a mask of guaranteed token boundaries over byte offsets 0 to ``len(text)`` inclusive."""
    is_letter, is_word_start, is_punctuation = (
        np.frombuffer(text.translate(table), bool)
        for table in (_LETTERS, _WORD_STARTS, _STOPS)
    )
    byte_values = np.frombuffer(text, np.uint8)
    is_boundary = np.zeros(len(text) + 1, bool)
    is_boundary[:-2] = (byte_values[:-1] == ord(" ")) & is_word_start[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    is_boundary[2:-1] |= (
        is_punctuation[:-2] & (byte_values[1:-1] == ord("\n")) & is_word_start[2:]
    )
    return is_boundary


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in definition["added_tokens"]
        )
    )
