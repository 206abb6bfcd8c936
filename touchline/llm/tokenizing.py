"""Batch tokenization with a cache, so that each distinct word is tokenized once.

A byte-level BPE tokenizer never merges across the start of a word, or from a letter into punctuation. Texts are split
at these boundaries, and only chunks missing from the task's cache are sent to the tokenizer. This produces the same
ids as tokenizing the full texts, several times faster. Other tokenizer types fall back to encoding the full texts.
"""

import json
import string
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from touchline.llm.batches import to_binary_array

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_REMEMBERED_CHUNKS = 600_000

_CHUNKS_PER_CALL = 128
_OTHER, _SPACE, _PUNCTUATION, _NON_ASCII, _LETTER_OR_DIGIT = range(5)
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def _classify_byte(byte: int) -> int:
    if byte >= 0x80:
        return _OTHER if byte in _UNICODE_SPACE_LEAD_BYTES else _NON_ASCII
    if chr(byte).isalnum():
        return _LETTER_OR_DIGIT
    return (
        _PUNCTUATION
        if chr(byte) in string.punctuation
        else _SPACE if chr(byte) == " " else _OTHER
    )


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def _borders(parts: list[bytes]) -> np.ndarray:
    return np.fromiter(chain([0], map(len, parts)), np.int64).cumsum()


def _find_split_points(
    data: bytes, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over the bytes: spaces that start a word, and punctuation that directly follows a word."""
    classes = np.frombuffer(data.translate(_BYTE_CLASSES) + bytes([_OTHER]), np.uint8)
    is_word_start = (classes == _SPACE) & (np.roll(classes, -1) >= _PUNCTUATION)
    is_word_start[offsets - 1] = False
    return is_word_start, (classes == _PUNCTUATION) & (
        np.roll(classes, 1) == _LETTER_OR_DIGIT
    )


def _supports_word_splitting(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
    )


class Encoder:
    """A caching tokenizer loaded from a JSON string. It does not add special tokens, pad or truncate."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._may_cut = _supports_word_splitting(json.loads(tokenizer_json))
        self._added_tokens = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        texts = [text.decode(errors="replace").encode() for text in texts]
        data = b"".join(texts)
        text_offsets = _borders(texts)
        if not self._may_cut or any(token in data for token in self._added_tokens):
            ids = list(map(self._ids, texts))
            return (
                np.frombuffer(b"".join(ids), TOKEN_ID_DTYPE),
                _borders(ids) // TOKEN_ID_DTYPE.itemsize,
            )

        is_split_point = np.logical_or(*_find_split_points(data, text_offsets))
        is_split_point[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_split_point)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        _, offsets, ids = (
            self._look_up(chunks.dictionary).take(chunks.indices).buffers()
        )
        id_offsets = (
            np.frombuffer(offsets, np.int32)[
                np.searchsorted(chunk_offsets, text_offsets)
            ]
            // TOKEN_ID_DTYPE.itemsize
        )
        return np.frombuffer(ids, TOKEN_ID_DTYPE, id_offsets[-1]), id_offsets.astype(
            np.int64
        )

    def _ids(self, text: bytes) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()

    def _look_up(self, distinct_chunks: pa.Array) -> pa.Array:
        """Return each chunk's token ids as bytes, tokenizing and caching any cache misses."""
        if len(self._known) > MAX_REMEMBERED_CHUNKS:
            self._known.clear()
        chunks = distinct_chunks.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._known.get, chunks), object, len(chunks))
        is_cache_miss = np.equal(ids, None)
        ids[is_cache_miss] = self._tokenize(chunks[is_cache_miss].tolist())
        self._known.update(zip(chunks[is_cache_miss], ids[is_cache_miss]))
        return pa.array(ids, pa.binary())

    def _tokenize(self, chunks: list[bytes]) -> np.ndarray:
        """Tokenize chunks in batches concatenated at word starts, then split the ids per chunk by token byte length."""
        data, offsets = b"".join(chunks), _borders(chunks)
        is_batch_start = ~_find_split_points(data, offsets)[0][offsets]
        is_batch_start[::_CHUNKS_PER_CALL] = True
        ids = b"".join(
            self._ids(data[start:end])
            for start, end in pairwise(offsets[is_batch_start])
        )
        token_ends = self._token_bytes[np.frombuffer(ids, TOKEN_ID_DTYPE)].cumsum()
        id_offsets = (
            np.searchsorted(token_ends, offsets, side="right") * TOKEN_ID_DTYPE.itemsize
        )
        return to_binary_array(ids, id_offsets).to_numpy(zero_copy_only=False)
