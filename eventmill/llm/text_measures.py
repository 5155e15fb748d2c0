"""Document-level text quality features for any language with whitespace-delimited words."""

import math
from collections import Counter
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from eventmill.llm.texts import WHITE_SPACE, map_texts, iter_text_windows

# Ratio features as (numerator, denominator) counts. The log text length is the last feature.
_RATIOS = (
    ("capitals", "letters"),
    ("digits", "bytes"),
    ("punctuation", "bytes"),
    ("exclamations", "words"),
    ("symbols", "bytes"),
    ("symbols", "words"),
    ("spaces", "bytes"),
    ("letters", "words"),
    ("lines", "words"),
    ("repeated_words", "words"),
    ("repeated_top_word", "words"),
    ("repeated_word_pairs", "words"),
    ("repeated_lines", "lines"),
    ("unfinished_lines", "lines"),
)
FEATURE_NAMES = (*[f"{numer}_per_{denom}" for numer, denom in _RATIOS], "log_bytes")

# Repetition is counted within windows of this size, so that it does not grow with a text's length.
_WINDOW_BYTES = 1 << 15
_BYTE_CLASSES = {
    "capitals": ascii_uppercase.encode(),
    "letters": (ascii_uppercase + ascii_lowercase).encode() + bytes(range(0xC0, 0x100)),
    "digits": digits.encode(),
    "punctuation": b".,;:?'\"()-",
    "exclamations": b"!",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~" + bytes(range(9)),
    "spaces": WHITE_SPACE.encode(),
    "bytes": bytes(range(256)),
}
_BYTE_CLASS_MASKS = np.array(
    [[byte in chars for byte in range(256)] for chars in _BYTE_CLASSES.values()], float
)
_SENTENCE_ENDS = (b".", b"?", b"!", b'"', b":")


def extract_text_features(text_col: str = "text") -> Column:
    """Compute the ``FEATURE_NAMES`` values as an array of doubles, all 0 for null or empty text."""

    def compute(texts: pa.BinaryArray) -> pa.Array:
        return pa.array(
            [_compute_features(text) for text in texts.to_pylist()],
            pa.list_(pa.float64()),
        )

    return map_texts(text_col, compute, "array<double>")


def _compute_features(text: bytes) -> list[float]:
    counts = Counter()
    for window in iter_text_windows(text, _WINDOW_BYTES):
        counts.update(_count_window_stats(window))
    ratios = [counts[numer] / max(counts[denom], 1) for numer, denom in _RATIOS]
    return [*ratios, math.log1p(len(text))]


def _count_window_stats(window: bytes) -> dict[str, float]:
    byte_counts = np.bincount(np.frombuffer(window, np.uint8), minlength=256)
    words = window.lower().split()
    word_counts = Counter(words)
    lines = [line for line in map(bytes.strip, window.splitlines()) if line]
    return dict(
        zip(_BYTE_CLASSES, (_BYTE_CLASS_MASKS @ byte_counts).tolist()),
        words=len(words),
        lines=len(lines),
        repeated_words=len(words) - len(word_counts),
        repeated_top_word=max(word_counts.values(), default=1) - 1,
        repeated_word_pairs=len(words[1:]) - len(set(zip(words, words[1:]))),
        repeated_lines=len(lines) - len(set(lines)),
        unfinished_lines=sum(not line.endswith(_SENTENCE_ENDS) for line in lines),
    )
