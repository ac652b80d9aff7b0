"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import os
import struct
from collections.abc import Sequence
from functools import lru_cache

from tokenizers import Tokenizer

ID_BYTES = 4

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 32
_SEPARATOR = "~"

# Sample text used to detect whether whitespace affects a tokenizer's output.
_PROBE_TEXT = " It's  a\tTEST,\r\n of\v2 ways:\f café .\n\nthe End "


def as_bytes(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encodes text to the exact ids the tokenizer produces, without special tokens, packed with ``as_bytes``.

    If the tokenizer ignores whitespace and encodes each word independently, per-word ids are kept in a bounded cache,
    which is several times faster. Otherwise, the full text is passed to the tokenizer.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._divider = self._ids(_SEPARATOR)
        self._by_word = self._ids(_PROBE_TEXT) == b"".join(
            map(self._ids, _PROBE_TEXT.split())
        )

    def __call__(self, text: bytes) -> bytes:
        """Encode UTF-8 text as packed token ids."""
        if not self._by_word:
            return self._ids(text.decode(errors="replace"))
        words = text.split()
        ids = list(map(self._known.get, words))
        if cache_misses := [i for i, cached in enumerate(ids) if cached is None]:
            for i, word_ids in zip(
                cache_misses,
                self._ids_of_each([words[i] for i in cache_misses]),
                strict=True,
            ):
                ids[i] = word_ids
                if (
                    len(self._known) < _MAX_CACHED_WORDS
                    and len(words[i]) <= _MAX_CACHED_WORD_LENGTH
                ):
                    self._known[words[i]] = word_ids
        return b"".join(ids)

    def _ids_of_each(self, words: list[bytes]) -> list[bytes]:
        """Tokenize separator-joined words in one call, or individually if the separator's ids also occur elsewhere."""
        joined_ids = self._ids(
            f" {_SEPARATOR} ".encode().join(words).decode(errors="replace")
        )
        parts = joined_ids.split(self._divider) if self._divider else []
        return (
            parts
            if len(parts) == len(words)
            else [self._ids(word.decode(errors="replace")) for word in words]
        )

    def _ids(self, text: str) -> bytes:
        return as_bytes(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a vocabulary file's contents, cached across the tasks of a single-core worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
