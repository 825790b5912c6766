"""Spelling variants against all strings one letter away."""

import re
from collections import Counter

import pytest

from folio.llm.spelling import spelling_variants


def by_trying(texts, min_chars, min_count, ratio):
    seen = Counter("".join(c.lower() if c <= "Z" else c for c in w)
                   for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in seen.items() if len(w) >= min_chars and n >= min_count}
    letters = {c for w in words for c in w}
    form, near = {}, {}
    for word, n in words.items():
        others = {word[:k] + c + word[k + skip:] for k in range(len(word) + 1) for skip in (0, 1) for c in {"", *letters}}
        found = sorted((-words[w], w) for w in others & words.keys() - {word})
        near[word] = len(found)
        form[word] = found[0][1] if found and -found[0][0] >= ratio * n else None
    out = set()
    for word in words:
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, words[word], near[word], words.get(form[word])))
    return out


# Made up: common words with rarer misspellings, in chains, of repeated letters and at both ends.
TEXTS = (["running Running RUNNING runing"] * 20 + ["runing runin, runnings"] * 3 + ["runin"] * 1 + ["Größe größe grösse"] * 2
         + ["ÀÀÀÀ aaaa aaaaa aaa"] * 2 + ["naïve naive"] * 4 + ["x" * 300, "x" * 299] * 2
         + ["unmarked marked remarked", "", None, "1234 a-b", "日本語word word"] * 2)


@pytest.mark.parametrize("settings", [(3, 1, 2), (3, 2, 2), (4, 2, 10)])
def test_equals_trying_all_letters(spark, settings):
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(TEXTS)], "id int, text string, n int")
    rows = [tuple(r) for r in spelling_variants(docs, *settings).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == by_trying(TEXTS, *settings)


def test_forms_are_followed_to_the_last(spark):
    docs = spark.createDataFrame([("station " * 64 + "statoin statio " * 2 + "stations " * 8 + "statins",)], "text string")
    rows = {r["word"]: r for r in spelling_variants(docs, 5, 1, 4).collect()}
    assert (rows["statins"]["form"], rows["statins"]["root"]) == ("stations", "station")
    assert rows["statoin"]["form"] is None and rows["statoin"]["root"] == "statoin"


def test_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
