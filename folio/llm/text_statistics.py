"""Statistics of whole texts: words, symbols, repeated lines and repeated passages.

A word is a run of characters other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

import numpy as np
import pandas as pd

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["log_words", "word_length", "symbols", "dup_lines", "repeated_words", "distinct_words",
            "upper_case", "digits", "exclamations", "stops"]


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words that occur twice or more, first occurrences included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    if len(number) == len(words):
        return 0
    bits = len(number).bit_length()
    key = ids[:n]
    for k in range(1, window):
        if (k + 1) * bits > 63:  # number the windows anew so that a key stays exact
            key = np.unique(key, return_inverse=True)[1]
            key = np.unique(key * len(number) + ids[k:k + n], return_inverse=True)[1]
        else:
            key = (key << bits) | ids[k:k + n]
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for k in range(window):
        covered[k:k + n] |= twice
    return int(covered.sum())


def statistics(text: str | None) -> tuple:
    """COUNTS, then FEATURES, of one text; NULL counts as empty."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    n = len(words)
    chars = len(text) - sum(text.count(c) for c in SPACES)
    symbols = sum(text.count(c) for c in SYMBOLS)
    lines = [x for x in raw.split(b"\n") if x.strip()]
    dup_lines = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    per = 1 / max(n, 1)
    letters = raw.translate(None, b"abcdefghijklmnopqrstuvwxyz")
    upper = len(letters) - len(letters.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    digits = len(letters) - len(letters.translate(None, b"0123456789"))
    return (n, chars, symbols, dup_lines, repeats,
            np.log1p(n), chars * per, symbols * per, dup_lines / max(len(lines), 1), repeats * per,
            len(set(words)) * per, upper / max(chars, 1), digits / max(chars, 1), text.count("!") * per,
            text.count(".") * per)


def statistics_frame(texts: pd.Series) -> pd.DataFrame:
    """One row of COUNTS and FEATURES per text."""
    return pd.DataFrame([statistics(t) for t in texts], columns=COUNTS + FEATURES, index=texts.index)
