"""Turning texts into token ids inside a task."""

from __future__ import annotations

import re
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shelfledger.llm.arrays import Words, byte_view

TOKEN_ID_DTYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 250_000
_ENCODE_BATCH_SIZE = 1024
_PROBE_TEXT = " It's  a\ttest,\n12 Wörter\r\n\x0b\x0cend. "

# A plain word is Latin or Cyrillic letters, perhaps followed by punctuation. The lower case of İ is no single letter.
_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x250), *range(0x400, 0x460)]))
).replace("İ", "")
_PUNCTUATION = '.,;:!?#$%&*)"'
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)")


class Encoder:
    """A ``tokenizers`` tokenizer that adds no special tokens, never truncates and never pads.

    If the tokenizer drops white space, the ids of a text are those of its words. Most words of a corpus have been
    seen before, so their ids are remembered, which is many times faster than encoding whole texts. A new plain word
    goes straight to the tokenizer's model, provided that a probe of all such letters gives the same ids either way.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._remembered: dict[bytes, bytes] = {}
        self._punctuation_ids = lru_cache(maxsize=1024)(
            lambda marks: self._encode_each([marks])[0]
        )
        self._symbols = [
            self._as_the_model_sees(chr(code)) for code in range(ord(_LETTERS[-1]) + 1)
        ]

        whole, *words = self._encode_each([_PROBE_TEXT, *_PROBE_TEXT.split()])
        self._drops_white_space = whole == b"".join(words)
        plain = [
            _LETTERS,
            _LETTERS[::-1] + _PUNCTUATION,
            *(f"Word{mark}" for mark in _PUNCTUATION),
        ]
        added = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        hides_in_plain_words = any(
            set(token) <= set(_LETTERS + _PUNCTUATION) for token in added
        )
        agrees = self._encode_each(plain) == [
            self._encode_plain(word) for word in plain
        ]
        self._has_shortcut = agrees and not hides_in_plain_words

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the offset of each text among them. A null text is empty."""
        if self._drops_white_space:
            words = Words.of(texts)
            distinct, numbers = words.vocabulary()
            data, offsets = byte_view(
                pa.array(self._look_up(distinct), pa.large_binary()).take(numbers)
            )
            offsets = offsets[words.offsets]
        else:
            data, offsets = byte_view(
                pa.array(
                    self._encode_each(texts.fill_null("").to_pylist()),
                    pa.large_binary(),
                )
            )
        return data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        known = self._remembered
        found, unusual = list(map(known.get, words)), {}
        for place in [place for place, ids in enumerate(found) if ids is None]:
            word = words[place].decode(errors="replace")
            if self._has_shortcut and (ids := self._encode_plain(word)):
                found[place] = known[words[place]] = ids
            else:
                unusual[place] = word
        for place, ids in zip(
            unusual, self._encode_each(list(unusual.values())), strict=True
        ):
            found[place] = known[words[place]] = ids
        # Frequent words turn up early, so it is the latest arrivals that make room.
        while len(known) > _REMEMBERED_WORDS:
            known.popitem()
        return found

    def _encode_plain(self, word: str) -> bytes | None:
        if not (parts := _PLAIN_WORD_PATTERN.fullmatch(word)):
            return None
        ids = [
            token.id
            for token in self._model.tokenize(parts[1].translate(self._symbols))
        ]
        return struct.pack(f"<{len(ids)}I", *ids) + self._punctuation_ids(parts[2])

    def _as_the_model_sees(self, character: str) -> str:
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        normal = (
            character if normalizer is None else normalizer.normalize_str(character)
        )
        return (
            normal
            if splitter is None
            else "".join(part for part, _ in splitter.pre_tokenize_str(normal))
        )

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        calls = (
            texts[first : first + _ENCODE_BATCH_SIZE]
            for first in range(0, len(texts), _ENCODE_BATCH_SIZE)
        )
        encodings = (
            one
            for some in calls
            for one in self._tokenizer.encode_batch_fast(some, add_special_tokens=False)
        )
        return [
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        ]


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """One encoder per worker process, so that what it remembers serves all of the process's tasks."""
    return Encoder(definition)
