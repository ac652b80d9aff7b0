"""Language-agnostic, document-level features for separating prose from low-quality text."""

import math
import string

import numpy as np

from portillon.llm.ngrams import distinct, hash_ngrams, hash_words

_PUNCTUATION = ".,;:?'\"()-"
_CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": _PUNCTUATION,
    "symbols": "".join(char for char in string.punctuation if char not in _PUNCTUATION),
}
_BYTE_IN_CLASS = np.array(
    [
        [chr(byte) in chars for byte in range(256)]
        for chars in _CHARACTER_CLASSES.values()
    ]
)

FEATURES = (
    "log_words",
    "log_words_per_line",
    "mean_word_length",
    "word_variety",
    "stuttered_words",
    "repeated_trigrams",
    "repeated_lines",
    "finished_lines",
    *_CHARACTER_CLASSES,
)


def extract_text_features(text: bytes) -> list[float]:
    """Compute the ``FEATURES`` of a UTF-8 text, returning all zeros if it has no words."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    word_hashes = hash_words(words)
    trigrams = hash_ngrams(word_hashes, min(3, len(words)))
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    num_word_bytes = len(text) - byte_counts[list(string.whitespace.encode())].sum()
    return [
        math.log1p(len(words)),
        math.log1p(len(words) / len(lines)),
        num_word_bytes / len(words),
        math.log1p(len(distinct(word_hashes))) / math.log1p(len(words)),
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / len(words),
        1 - len(distinct(trigrams)) / len(trigrams),
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
        sum(line.endswith((b".", b"?", b"!", b'"')) for line in lines) / len(lines),
        *(_BYTE_IN_CLASS @ byte_counts / num_word_bytes),
    ]
