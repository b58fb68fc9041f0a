"""Tokenization inside Spark tasks using the ``tokenizers`` library, with a cache for repeated words."""

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyfall.llm.texts import Ragged, text_bytes, text_slices

_REMEMBERED_BYTES = 48 << 20
_PIECES_PER_CALL = 256
_SPACED_WORD = r"^ \pL+$"

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

_SPACE, _BREAK, _VISIBLE, _LETTER, _NO_LETTER = (1 << bit for bit in range(5))
_BYTE_KINDS = bytes(
    _SPACE * (code in b" \t\n\r")
    | _BREAK * (code in b"\t\n\r")
    | _VISIBLE
    * (32 < code < 127 or (code >= 0xC0 and code not in _UNICODE_SPACE_LEAD_BYTES))
    | (code < 128) * (_LETTER if chr(code).isalpha() else _NO_LETTER)
    for code in range(256)
)


class Encoder:
    """A caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A byte-level tokenizer never merges across pre-tokenization boundaries. For these tokenizers, texts are split
    at guaranteed boundaries, and only the pieces missing from a size-limited cache are sent to the library.
    Texts are encoded whole if they contain an added token or if the tokenizer is of any other kind.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._can_cut = _splits_by_byte_pattern(self._tokenizer) and " " not in "".join(
            self._added
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        )
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        raw = text_bytes(texts)
        split_offsets = self._cuts(texts, raw)
        buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(raw.values)]
        pieces = pa.Array.from_buffers(
            pa.large_string(), len(split_offsets) - 1, buffers
        ).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return Ragged(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(split_offsets, raw.bounds)],
        )

    def _cuts(self, texts: pa.Array, raw: Ragged) -> np.ndarray:
        is_split = np.zeros(len(raw.values) + 1, bool)
        if self._can_cut:
            is_split[raw.bounds] = True
            flags = np.frombuffer(raw.values.tobytes().translate(_BYTE_KINDS), np.uint8)
            left, right = flags[:-1], flags[1:]
            # Keep trailing whitespace in one piece, regardless of how the next text starts.
            next_visible = (right & _VISIBLE > 0) & ~is_split[1:-1]
            is_split[:-2] = next_visible & (left & _SPACE > 0)
            is_split[1:-1] |= (next_visible & (left & _BREAK > 0)) | (
                (left & _LETTER > 0) & (right & _NO_LETTER > 0)
            )
            for token in self._added:
                for row in np.flatnonzero(pc.match_substring(texts, token)):
                    is_split[raw.bounds[row] : raw.bounds[row + 1]] = False
        is_split[raw.bounds] = True
        return np.flatnonzero(is_split)

    def _ids_of(self, unique_pieces: pa.Array) -> pa.ListArray:
        cache_matches = (
            pc.index_in(self._pieces, unique_pieces).fill_null(-1).to_numpy()
        )
        indices = np.full(len(unique_pieces), -1)
        indices[cache_matches[cache_matches >= 0]] = np.flatnonzero(cache_matches >= 0)
        is_word = (
            pc.match_substring_regex(unique_pieces, _SPACED_WORD).to_numpy(
                zero_copy_only=False
            )
            & self._can_cut
        )
        words = np.flatnonzero((indices < 0) & is_word)
        non_words = np.flatnonzero((indices < 0) & ~is_word)
        cache_misses = np.concatenate([words, non_words])
        indices[cache_misses] = len(self._pieces) + np.arange(len(cache_misses))

        def iter_batches(piece_indices: np.ndarray) -> Iterator[pa.Array]:
            return text_slices(
                unique_pieces.take(piece_indices), max_rows=_PIECES_PER_CALL
            )

        new_pieces = unique_pieces.take(cache_misses)
        encoded = [
            *map(self._encode_words, iter_batches(words)),
            *map(self._encode_singly, iter_batches(non_words)),
        ]
        ids = pa.concat_arrays([self._ids, *encoded])
        if self._pieces.nbytes + new_pieces.nbytes + ids.nbytes <= _REMEMBERED_BYTES:
            self._pieces, self._ids = pa.concat_arrays([self._pieces, new_pieces]), ids
        return ids.take(indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode space-prefixed words as one string for speed, then split the ids back into words by byte length."""
        joined = text_bytes(words)
        (encoding,) = self._tokenizer.encode_batch_fast(
            [joined.values.tobytes().decode()], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        return Ragged(
            ids,
            np.searchsorted(np.cumsum(self._token_bytes[ids]), joined.bounds, "right"),
        ).to_arrow()

    def _encode_singly(self, pieces: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            pieces.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return this worker process's encoder, so that its cache is reused across tasks."""
    return Encoder(definition)


def _splits_by_byte_pattern(tokenizer: Tokenizer) -> bool:
    config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    is_plain_byte_level = (
        tokenizer.normalizer is None and config.get("type") == "ByteLevel"
    )
    return (
        is_plain_byte_level and config["use_regex"] and not config["add_prefix_space"]
    )
