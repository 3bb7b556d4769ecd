"""Encode text to token IDs with the `tokenizers` library, caching the result for each word."""

from __future__ import annotations

import json
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.kernels.arrays import ArrowColumn
from shelfrank.llm.kernels.buffers import byte_view, from_binary, to_binary

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 96 << 20
_CACHE_ENTRY_BYTES = 130
# A run of Western European or Cyrillic letters in UTF-8: a single word for both pre-tokenizers, and unchanged by NFC.
_PLAIN_WORD = r"^ ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF]|\xD0[\x80-\xBF]|\xD1[\x80-\x9F])+$"
# Punctuation that terminates the preceding word.
_PUNCTUATION = '!"#$%&()*+,-./:;=?'
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
# The GPT-2 and CLIP pre-tokenizers, which always have a word boundary wherever `_find_piece_offsets` splits.
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_WORD_LEVEL_PRE_TOKENIZER = {
    "type": "Sequence",
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {
                "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
            },
            "behavior": "Removed",
            "invert": True,
        },
        _BYTE_LEVEL_PRE_TOKENIZER | {"use_regex": False},
    ],
}
# Normalizers that never depend on context across those split points.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Byte-to-Unicode mapping of byte-level models: visible Latin-1 characters map to themselves, the rest to U+0100 onward.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
)
_BYTE_ALPHABET = np.where(
    _IS_VISIBLE, np.arange(256), 0xFF + np.cumsum(~_IS_VISIBLE)
).astype("<u2")


class CachingEncoder:
    """Produces the same IDs as `Tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    Texts are split at the tokenizer's own word boundaries, and the IDs of each piece are cached. On a cache
    miss, plain words are passed directly to the tokenizer's model. If the tokenizer is not known to split at
    those boundaries, texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        # Imported lazily because only tokenization jobs need this library.
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._may_cut = _splits_at_word_boundaries(config)
        self._drops_blanks = config["pre_tokenizer"] == _WORD_LEVEL_PRE_TOKENIZER
        self._lowers = {"type": "Lowercase"} in _get_normalizers(config)
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    @property
    def id_limit(self) -> int:
        return max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: ArrowColumn, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token IDs and per-text offsets, appending `eos_id` to each text. Nulls are treated as empty."""
        data, offsets = byte_view(texts)
        piece_offsets = (
            _find_piece_offsets(data, offsets) if self._may_cut else np.unique(offsets)
        )
        pieces = pc.dictionary_encode(to_binary(data, piece_offsets))
        ids, piece_starts = from_binary(
            self._recall(pieces.dictionary).take(pieces.indices), np.uintc
        )
        starts = piece_starts[np.searchsorted(piece_offsets, offsets)]
        return np.insert(ids, starts[1:], eos_id).astype(
            TOKEN_ID_DTYPE, copy=False
        ), starts + np.arange(len(starts))

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Look up the packed token IDs of distinct pieces, encoding and caching any misses."""
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        cache_keys = pieces.to_numpy(zero_copy_only=False)
        cached = pa.array(list(map(self._known.get, cache_keys.tolist())), pa.binary())
        misses = np.flatnonzero(cached.is_null())
        is_word = (
            np.asarray(pc.match_substring_regex(pieces.take(misses), _PLAIN_WORD))
            & self._may_cut
        )
        words = cache_keys[misses[is_word]].tolist()
        other_pieces = cache_keys[misses[~is_word]].tolist()
        encoded = (self._encode_words(words) if words else []) + list(
            map(self._encode_text, other_pieces)
        )
        self._known.update(zip(words + other_pieces, encoded))

        encoded = pa.array(encoded, pa.binary())
        take_indices = np.arange(len(pieces))
        self._known_bytes += (
            _CACHE_ENTRY_BYTES * len(misses)
            + encoded.nbytes
            + sum(map(len, other_pieces))
        )
        take_indices[np.append(misses[is_word], misses[~is_word])] = len(
            pieces
        ) + np.arange(len(misses))
        return pa.concat_arrays([cached, encoded]).take(take_indices)

    def _encode_text(self, text: bytes) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return array("I", encoding.ids).tobytes()

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        joined = b",".join(words)
        tokenize = self._tokenizer.model.tokenize
        joined = joined.decode().lower().encode() if self._lowers else joined
        joined = joined.replace(b" ", b"") if self._drops_blanks else joined
        byte_level_words = (
            _BYTE_ALPHABET[np.frombuffer(joined, np.uint8)]
            .tobytes()
            .decode("utf-16-le")
            .split(",")
        )
        return [
            array("I", [token.id for token in tokenize(word)]).tobytes()
            for word in byte_level_words
        ]


def _get_normalizers(config: dict) -> list[dict]:
    normalizer = config["normalizer"]
    return normalizer.get("normalizers", [normalizer]) if normalizer else []


def _splits_at_word_boundaries(config: dict) -> bool:
    return (
        config["pre_tokenizer"]
        in (_BYTE_LEVEL_PRE_TOKENIZER, _WORD_LEVEL_PRE_TOKENIZER)
        and all(
            normalizer in _LOCAL_NORMALIZERS for normalizer in _get_normalizers(config)
        )
        and not config["model"].get("dropout")
        and all(map(_is_split_safe_token, config["added_tokens"]))
    )


def _is_split_safe_token(token: dict) -> bool:
    """Return whether an added token can neither span a split point nor occur inside a plain word."""
    may_span_split = (
        token["lstrip"]
        or token["rstrip"]
        or set(token["content"]) & set(f" \n{_PUNCTUATION}")
    )
    return not (may_span_split or token["content"].isalpha())


def _find_piece_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into pieces.

    Splits occur between texts, between a visible character and a space or newline, around a single newline, and
    between a letter and punctuation.
    """
    previous = np.roll(data, 1)[:-1]
    current = data[:-1]
    following = data[1:]
    # In UTF-8, lead bytes C3 to DF never start whitespace, and C3 starts only letters, U+00D7 (97) and U+00F7 (B7).
    is_visible = ((current > 0x20) & (current < 0x7F)) | (
        (previous >= 0xC3) & (previous <= 0xDF)
    )
    next_is_visible = ((following > 0x20) & (following < 0x7F)) | (
        (following >= 0xC3) & (following <= 0xDF)
    )
    lowercased = current | 0x20
    is_letter = ((lowercased >= ord("a")) & (lowercased <= ord("z"))) | (
        (previous == 0xC3) & (lowercased != 0xB7)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible & (
        (following == ord(" ")) | (following == ord("\n"))
    )
    is_boundary[1:-1] |= is_boundary[:-2] & (current == ord("\n")) & next_is_visible
    is_boundary[1:-1] |= is_letter & _IS_PUNCTUATION.take(following)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
