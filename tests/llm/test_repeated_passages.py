"""Repeated passages against a count of all windows."""

from collections import Counter

import pytest

from folio.llm.repeated_passages import Windows, remove_repeated


def by_counting(texts, window):
    """(words, removed, kept text) of each text."""
    docs = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(d[k:k + window]) for d in docs for k in range(len(d) - window + 1))
    out = []
    for words in docs:
        covered = set()
        for k in range(len(words) - window + 1):
            if seen[tuple(words[k:k + window])] > 1:
                covered.update(range(k, k + window))
        kept = [w for k, w in enumerate(words) if k not in covered]
        out.append((len(words), len(covered), b" ".join(kept).decode()))
    return out


PASSAGE = " ".join(f"w{k}" for k in range(12))
TEXTS = [
    f"start {PASSAGE} end", f"other\n{PASSAGE}\tmore", PASSAGE, "short text", "", None, "   ",
    "la " * 40, "la la la la la", f"{PASSAGE} between {PASSAGE}", "één twee drie vier vijf zes", "één twee drie vier vijf zes",
    "a b c d e f g", "a b c d e f", " ".join(f"x{k % 7}" for k in range(3000)), "W0 w1 w2 w3 w4",
]


@pytest.mark.parametrize("window", [2, 5, 9])
def test_equals_a_count_of_all_windows(spark, window):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(k, t, 0) for k, t in rows], "doc_id long, text string, _key int")
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in remove_repeated(docs, window).collect()}
    assert got == dict(enumerate(by_counting(TEXTS, window)))


def test_repeated_rows_and_ids(spark):
    rows = [(1, PASSAGE), (1, PASSAGE), (None, "one two three four five six"), (None, "seven eight"), (2, "one two three four five")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["n_removed"], r["text"]) for r in remove_repeated(docs, 5).collect())
    assert got == [(0, 0, "seven eight"), (0, 5, "six"), (1, 12, ""), (1, 12, ""), (2, 5, "")]


def test_a_full_sketch_loses_nothing(spark):
    texts = [f"{k} {PASSAGE} " + " ".join(f"{k}-{j}" for j in range(200)) for k in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [tuple(r)[1:] for r in remove_repeated(docs, 9, max_cells=8).orderBy("doc_id").select("doc_id", "n_words", "n_removed", "text").collect()]
    assert got == by_counting(texts, 9)


def test_no_rows(spark):
    assert remove_repeated(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_repeated_window_has_a_repeated_anchor():
    windows = Windows(["a b a b a b a b a b a b a b", PASSAGE, PASSAGE], 6)
    times = Counter(windows.chosen_anchors().tolist())
    starts = Counter(windows.exact(windows.whole.nonzero()[0])[0].tolist())
    for anchor, exact in zip(windows.anchors[windows.whole].tolist(), windows.exact(windows.whole.nonzero()[0])[0].tolist()):
        assert times[anchor] >= starts[exact]
