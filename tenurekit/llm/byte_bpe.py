"""Batch tokenization with a `tokenizers` definition, deduplicating words so that each is encoded only once.

A byte-level BPE tokenizer pre-tokenizes text with a fixed regex before applying merges. Texts are pre-split into
segments at positions where that regex always splits, and each distinct segment is encoded once. Other tokenizer types
receive the texts unsplit.
"""

from __future__ import annotations

import codecs
import json
import string
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

WORDS_PER_CALL = 200

# A segment that the pre-tokenizer never splits: Latin letters with an optional leading space.
_PLAIN_WORD = r"\A ?[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}]+\z"

# This byte never occurs in UTF-8, so it can delimit words within one model call, provided no merge uses it.
_SEPARATOR = b"\xff"

# Bit flags for byte classes. A two-byte character that starts with a `_WIDE_START` byte is never whitespace.
_SPACE, _STOP, _LETTER, _VISIBLE, _LINE_FEED, _WIDE_START = (
    1 << bit for bit in range(6)
)
_CLASS_MEMBERS = {
    _SPACE: b" ",
    _STOP: b".,!?;:",
    _LETTER: string.ascii_letters.encode(),
    _VISIBLE: range(0x21, 0x7F),
    _LINE_FEED: b"\n",
    _WIDE_START: range(0xC3, 0xE0),
}
_BYTE_CLASSES = bytes(
    sum(bit for bit, members in _CLASS_MEMBERS.items() if byte in members)
    for byte in range(256)
)


def _build_byte_alphabet() -> str:
    """Map each byte to its vocabulary character: itself if visible, else the next unused code point from U+0100."""
    unused_code_points = iter(range(0x100, 0x200))
    return "".join(
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(unused_code_points)
        )
        for byte in range(256)
    )


_ALPHABET = _build_byte_alphabet()


def _find_safe_splits(text: bytes) -> np.ndarray:
    """Return a mask of the byte offsets where the pre-tokenizer always splits, regardless of context.

    It splits before a space that follows a word, punctuation that follows a letter, and a letter that follows a single
    line feed. The last entry represents the end of the text.
    """
    byte_classes = np.frombuffer(
        b"\0\0" + text.translate(_BYTE_CLASSES) + b"\0", np.uint8
    )

    def has_class(lookback: int, flag: int) -> np.ndarray:
        return (byte_classes[2 - lookback : len(byte_classes) - lookback] & flag) > 0

    split_mask = has_class(0, _SPACE) & (
        has_class(1, _VISIBLE) | has_class(2, _WIDE_START)
    )
    split_mask |= has_class(0, _STOP) & has_class(1, _LETTER)
    split_mask |= (
        has_class(0, _LETTER) & has_class(1, _LINE_FEED) & has_class(2, _VISIBLE)
    )
    return split_mask


class TextEncoder:
    """Batch encoder equivalent to `Tokenizer.encode(text, add_special_tokens=False)` without truncation or padding."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary = max(self._tokenizer.get_vocab().values()) + 1
        self._merger = (
            Tokenizer(self._tokenizer.model)
            if _supports_presplitting(json.loads(definition))
            else None
        )

    def encode(
        self, batches: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened token ids and per-text token counts for each batch. Nulls are treated as empty strings.

        All batches share one segment dictionary, but token ids are materialized for only one batch at a time.
        """
        segments, text_offsets = zip(*map(self._cut, batches))
        segments = pa.chunked_array(segments).dictionary_encode().chunks
        encoded = self._encode_pieces(segments[0].dictionary)
        pa.default_memory_pool().release_unused()
        for batch_segments, batch_text_offsets in zip(
            segments, text_offsets, strict=True
        ):
            _, offsets_buffer, ids_buffer = encoded.take(
                batch_segments.indices
            ).buffers()
            token_offsets = (
                np.frombuffer(offsets_buffer, np.int64)[batch_text_offsets] // 4
            )
            yield np.frombuffer(ids_buffer, "<u4", token_offsets[-1]), np.diff(
                token_offsets
            )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into segments, followed by an empty sentinel segment.

        Also return the index of each text's first segment and of the sentinel.
        """
        text_bytes = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = b"".join(text_bytes)
        text_offsets = np.cumsum([0, *map(len, text_bytes)])
        split_mask = (
            _find_safe_splits(data) if self._merger else np.zeros(len(data) + 1, bool)
        )
        split_mask[text_offsets] = True
        offsets = np.append(split_mask.nonzero()[0], len(data)).astype(np.int32)
        segments = pa.Array.from_buffers(
            pa.string(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        return segments, np.searchsorted(offsets, text_offsets)

    def _encode_pieces(self, segments: pa.Array) -> pa.Array:
        """Return each segment's token ids as packed 32-bit integers."""
        is_plain = pc.match_substring_regex(segments, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        ) & bool(self._merger)
        plain_words, other_segments = (
            segments.filter(mask).cast(pa.binary()) for mask in (is_plain, ~is_plain)
        )
        other_texts = (
            text.decode(errors="replace") for text in other_segments.to_pylist()
        )
        other_ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in other_texts
        ]
        ids, offsets = self._merge(plain_words)
        offsets = np.concatenate(
            [
                [0],
                offsets,
                len(ids) + np.cumsum(list(map(len, other_ids)), dtype=np.int64),
            ]
        )
        ids = np.concatenate([ids, np.fromiter(chain.from_iterable(other_ids), "<u4")])
        buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids)]
        packed_ids = pa.Array.from_buffers(pa.large_binary(), len(segments), buffers)
        return packed_ids.take(
            np.where(
                is_plain, is_plain.cumsum(), len(plain_words) + (~is_plain).cumsum()
            )
            - 1
        )

    def _merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to plain words, skipping pre-tokenization. Return token ids and each word's end offset."""
        id_chunks = [np.empty(0, "<u4")]
        for start in range(0, len(words), WORDS_PER_CALL):
            chunk = (
                _SEPARATOR.join(words[start : start + WORDS_PER_CALL].to_pylist())
                + _SEPARATOR
            )
            chunk_text, _ = codecs.charmap_decode(chunk, "strict", _ALPHABET)
            id_chunks.append(
                np.array(
                    self._merger.encode_batch_fast(
                        [chunk_text], add_special_tokens=False
                    )[0].ids,
                    "<u4",
                )
            )
        ids = np.concatenate(id_chunks)
        is_separator = ids == self._tokenizer.token_to_id(_ALPHABET[_SEPARATOR[0]])
        return ids[~is_separator], is_separator.nonzero()[0] - np.arange(len(words))


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> TextEncoder:
    """Build an encoder from the contents of a tokenizer file, cached across tasks on the same worker."""
    return TextEncoder(definition)


def _supports_presplitting(definition: dict) -> bool:
    """Check for plain byte-level BPE where no added token spans a split point and no merge uses the separator."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    separator = _ALPHABET[_SEPARATOR[0]]
    return (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and [token for token in model["vocab"] if separator in token] == [separator]
        and all(map(_is_split_safe_token, definition["added_tokens"]))
    )


def _is_split_safe_token(token: dict) -> bool:
    content = token["content"]
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return (
        not is_context_sensitive
        and content[0] in "<["
        and not _find_safe_splits(content.encode()).any()
    )
