"""Group spelling variants: words that differ by one inserted, deleted or replaced letter.

The words form two tries, one over their letters and one over their reversed
letters, whose nodes are numbered. A word cut in two at some place is then a
pair of numbers (prefix node, suffix node). Two words are neighbours exactly
if they meet in such a pair: both with one letter left out there (replaced), or
one with a letter left out and the other cut without a gap (inserted). So exact
neighbours come from equality of integers, and no two words are compared.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.storage import stored

# Letters are A-Z, a-z and U+00C0 to U+00FF. Only A-Z are lower-cased.
OTHER = re.compile("[^\x00-\x7fÀ-ÿ]+")
FOLD = bytes(c if c > 127 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
MAX_HELD = 200_000
SHORT = 3  # prefixes with fewer letters are numbered by their letters


def letter_runs(text: str) -> list[bytes]:
    """The runs of letters in ``text``, in order, lower-cased, as UTF-8."""
    return (text if text.isascii() else OTHER.sub(" ", text)).encode().translate(FOLD).split()


def count_words(texts: DataFrame, min_chars: int, min_count: int) -> DataFrame:
    """``word, n`` of all runs with enough letters that occur often enough over all ``texts``."""
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def count(batches):
        held: Counter[bytes] = Counter()

        def words():
            long = [(w, n) for b, n in held.items() if len(b) >= min_chars and len(w := b.decode()) >= min_chars]
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in long], pa.string()),
                                               pa.array([n for _, n in long], pa.int64())], schema=schema)

        for batch in batches:
            for text in batch.column("text"):
                held.update(letter_runs(text.as_py() or ""))
                if len(held) > MAX_HELD:
                    yield words()
                    held.clear()
        yield words()

    return (texts.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _numbered(words: DataFrame, column: str, nodes: str) -> DataFrame:
    """``words`` with the trie nodes on the way to ``column``: one number for each prefix, the empty one included.

    Words that share three letters are in one partition, in order. A word then
    shares the nodes of its common prefix with the word before it, and only
    that word is kept in memory.
    """
    def number(batches):
        base, made, before, path = TaskContext.get().partitionId() << 36, 0, "", [-1]
        for batch in batches:
            out = []
            for word in batch.column(column).to_pylist():
                same = next((k for k, (a, b) in enumerate(zip(word, before)) if a != b), min(len(word), len(before)))
                path = path[:same + 1]
                for k in range(same + 1, len(word) + 1):
                    if k < SHORT:
                        path.append(-1 - sum(ord(c) << (21 * j) for j, c in enumerate(word[:k])))
                    else:
                        made += 1
                        path.append(base + made)
                before = word
                out.append(path)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.list_(pa.int64()))],
                                             [*batch.schema.names, nodes])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.schema)
    return (words.repartitionByRange(F.substring(column, 1, SHORT)).sortWithinPartitions(column)
            .mapInArrow(number, f"{fields}, {nodes} array<long>"))


def _keys(words: DataFrame) -> DataFrame:
    """``p, s, id, weight``: every pair of trie nodes that a word has, once with and once without a letter between.

    ``weight`` is four times the word's count plus 2 for a cut without a gap,
    and else 1 or 0: a letter that repeats the one before it has 0, because
    leaving out either gives the same word.
    """
    def pairs(batches):
        for batch in batches:
            text = "".join(batch.column("word").to_pylist())
            letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            p, s = (batch.column(c).flatten().to_numpy() for c in ("prefixes", "suffixes"))
            sizes = np.diff(batch.column("prefixes").offsets.to_numpy())  # one more than the letters
            word = np.repeat(np.arange(len(sizes)), sizes)
            first = np.cumsum(sizes) - sizes
            at = np.arange(len(p))
            back = first[word] + sizes[word] - 1 - (at - first[word])  # the suffix that starts where the prefix ends
            ids, n = (batch.column(c).to_numpy()[word] for c in ("id", "n"))
            gap = back > first[word]  # a letter follows
            repeats = np.zeros(len(p), bool)
            repeats[gap] = np.append(False, letters[1:] == letters[:-1]) & (at > first[word])[gap]
            columns = [(p, s[back], ids, 4 * n + 2), (p[gap], s[back[gap] - 1], ids[gap], 4 * n[gap] + ~repeats[gap])]
            for part in columns:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in part], ["p", "s", "id", "weight"])

    return words.select("id", "n", "word", "prefixes", "suffixes").mapInArrow(pairs, "p long, s long, id long, weight long")


def neighbours(words: DataFrame) -> DataFrame:
    """``id, n_near, best``: neighbours of each word that has any, and the most frequent of them.

    Words that meet in one pair of trie nodes differ by one letter, except for
    a second way to leave out a repeated letter, which does not count; so every
    two neighbours meet just once. At most one word for each letter meets in a
    pair, and one more. ``best`` is ``(-n, id)``; it is NULL where no neighbour is
    more frequent than the word.
    """
    def meet(batches):
        held = np.zeros((0, 4), np.int64)

        def groups(rows):
            """Results of whole groups in ``rows``, sorted by pair."""
            new = np.append(True, (np.diff(rows[:, 0]) != 0) | (np.diff(rows[:, 1]) != 0))
            starts = np.flatnonzero(new)
            group = np.cumsum(new) - 1
            total = lambda x: np.add.reduceat(x.astype(np.int64), starts)[group]
            place, n = rows[:, 3] & 3, rows[:, 3] >> 2
            near = np.where(place == 2, total(place == 1), total(place < 2) - 1 + (place == 1) * total(place == 2))
            best = np.lexsort((rows[:, 2], -n, group))[starts][group]
            some = (np.diff(np.append(starts, len(rows))) > 1)[group]
            return pa.RecordBatch.from_arrays([pa.array(c[some]) for c in (rows[:, 2], near, n, -n[best], rows[best, 2])],
                                              ["id", "near", "n", "top_n", "top_id"])

        for batch in batches:
            rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns], 1)])
            last = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(1))
            cut = int(last[-1]) + 1 if len(last) else 0  # the last pair may go on in the next batch
            held = rows[cut:]
            if cut:
                yield groups(rows[:cut])
        if len(held):
            yield groups(held)

    met = (_keys(words).repartition("p", "s").sortWithinPartitions("p", "s")
           .mapInArrow(meet, "id long, near long, n long, top_n long, top_id long"))
    top = F.when(-F.col("top_n") > F.col("n"), F.struct(F.col("top_n").alias("n"), F.col("top_id").alias("id")))
    return met.groupBy("id").agg(F.sum("near").alias("n_near"), F.min(top).alias("best"))


def _last_forms(links: DataFrame, links_in_row: int) -> DataFrame:
    """``id, last``: where each word's chain of forms ends; every step doubles the distance followed."""
    reached = links.select("id", F.col("form").alias("last"))
    for _ in range(links_in_row.bit_length()):
        further = reached.select(F.col("id").alias("last"), F.col("last").alias("_further"))
        reached = stored(reached.join(further, "last", "left")
                         .select("id", F.coalesce("_further", "last").alias("last")), "last-forms")
    return reached


def spelling_variants(docs: DataFrame, min_chars: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word with ``min_chars`` letters and ``min_count`` occurrences.

    ``n_near`` counts the word's neighbours. ``form`` is the most frequent of
    them (of equals the first in code-point order) if it is at least ``ratio``
    times as frequent as the word, else NULL. ``root`` follows forms to the
    last one. NULL and empty texts have no words; repeated rows count each
    time; an empty table gives an empty result; columns other than ``text``
    are ignored.
    """
    if min_chars < SHORT or ratio < 2:
        raise ValueError("words need at least three letters, and forms at least twice the count")
    words = _numbered(count_words(docs, min_chars, min_count), "word", "prefixes").withColumn("id", F.element_at("prefixes", -1))
    words = stored(_numbered(words.withColumn("reversed", F.reverse("word")), "reversed", "suffixes").drop("reversed"), "words")
    found = words.select("id", "word", "n").join(neighbours(words), "id", "left")
    is_form: Column = -F.col("best.n") >= ratio * F.col("n")
    found = stored(found.select("id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                F.when(is_form, F.col("best.id")).alias("form")), "neighbours")
    links = found.where("form IS NOT NULL").select("id", "form")
    # Each link multiplies the count, so chains are no longer than the logarithm of the largest.
    most, length = found.agg(F.max("n")).first()[0] or 0, 0
    while ratio ** length * min_count <= most:
        length += 1
    named = found.select(F.col("id").alias("_id"), F.col("word").alias("_word"), F.col("n").alias("_n"))
    variants = (links.join(_last_forms(links, length), "id")
                .join(named.select(F.col("_id").alias("form"), F.col("_word").alias("form_word"), F.col("_n").alias("form_n")), "form")
                .join(named.select(F.col("_id").alias("last"), F.col("_word").alias("root")), "last")
                .select("id", "form_word", "form_n", "root"))
    return found.join(variants, "id", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root", "word").alias("root"), "n",
        F.col("n_near").cast("long").alias("n_near"), "form_n")
