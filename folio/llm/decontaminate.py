"""Find training documents that contain test items.

The test items form an inverted index with BM25 weights. Every passage of every
document is a query: passages are windows of two neighbouring blocks, each as
long as the longest item, so an item always lies whole in one passage. Scores
are shares of the item's own score, so one threshold serves all items.

Retrieval is block-max WAND, done for many passages at once. A passage is
skipped if the best weights of its telling terms cannot reach the threshold;
then whole blocks of items are skipped by the sum of the best weights in the
block; only the remaining items are scored. Nothing above the threshold is
lost. A retrieved item counts if its question and its answer both appear.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.tokens import lots

WORD = re.compile(r"\w+")
K1, B = 1.2, 0.75
LOT_PASSAGES = 512  # searched at once; bounds the postings that are held
MATCH_SQL = "array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double>>"


def question_and_answer(text: str) -> tuple[str, str]:
    """Split an item before its last sentence; an item of one sentence has no separate answer."""
    parts = re.split(r"(?<=[.!?])\s+", text.strip())
    return (" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (text, "")


def shingles(words: list[str], size: int = 5) -> set[tuple[str, ...]]:
    """Runs of ``size`` words; a shorter text is one run."""
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


@dataclass
class ItemIndex:
    """Postings of one set of items, sorted by term and item, with the best weight per term and item block."""

    term: dict[str, int]
    item_ids: list[int]
    parts: list[tuple[set, set]]
    posting_start: np.ndarray
    posting_item: np.ndarray
    posting_weight: np.ndarray
    telling: np.ndarray
    block_best: np.ndarray
    block_items: int
    passage_block: int
    threshold: float

    def search(self, ids: np.ndarray, passage: np.ndarray, n_passages: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(passage, item, score) of all items above the threshold, for distinct (passage, term) pairs."""
        found = []
        for first in range(0, n_passages, LOT_PASSAGES):
            a, b = np.searchsorted(passage, [first, first + LOT_PASSAGES])
            rows, terms = passage[a:b] - first, ids[a:b]
            if not len(rows):
                continue
            starts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
            best = np.zeros((LOT_PASSAGES, self.block_best.shape[1]), np.float32)
            best[rows[starts]] = np.add.reduceat(self.block_best[terms], starts)
            promising = best >= self.threshold - 1e-4
            counts = np.diff(self.posting_start)[terms] * promising.any(1)[rows]
            at = np.repeat(self.posting_start[terms] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
            at += np.arange(len(at))
            row, item = np.repeat(rows, counts), self.posting_item[at]
            wanted = promising[row, item // self.block_items]
            key = row[wanted] * len(self.item_ids) + item[wanted]
            keys, place = np.unique(key, return_inverse=True)
            score = np.bincount(place, self.posting_weight[at[wanted]], len(keys))
            hit = score >= self.threshold - 1e-9
            found.append((keys[hit] // len(self.item_ids) + first, keys[hit] % len(self.item_ids), score[hit]))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        return tuple(np.concatenate(x) for x in zip(*found))


@dataclass
class ItemTotals:
    """What the scores need to know of all items: their number, lengths in words, and how many have each term."""

    items: int
    mean_length: float
    longest: int
    with_term: Counter


def split_items(items: list[tuple[int, str, str]]) -> list[tuple[int, list[str], list[str]]]:
    """Words of (id, question, answer) rows; items without words can never be found and are left out."""
    split = ((i, WORD.findall(q.lower()), WORD.findall(a.lower())) for i, q, a in items)
    return [(i, q, a) for i, q, a in split if q or a]


def item_totals(split: list[tuple[int, list[str], list[str]]]) -> ItemTotals:
    """Totals over all items, whichever index they go to."""
    lengths = [len(q) + len(a) for _, q, a in split]
    return ItemTotals(len(split), sum(lengths) / max(1, len(split)), max(lengths, default=1),
                      Counter(chain.from_iterable({*q, *a} for _, q, a in split)))


def build_index(split: list[tuple[int, list[str], list[str]]], totals: ItemTotals, threshold: float = 0.6,
                block_items: int = 16) -> ItemIndex:
    """Index some of the items that ``totals`` covers, so that scores do not depend on which ones go together."""
    lengths = np.array([len(q) + len(a) for _, q, a in split], float)
    term: dict[str, int] = {}
    rows = []
    for n, (_, q, a) in enumerate(split):
        for word in q + a:
            rows.append((term.setdefault(word, len(term)), n))
    pairs, tf = np.unique(np.array(rows, np.int64).reshape(-1, 2), axis=0, return_counts=True)
    terms, item = pairs[:, 0], pairs[:, 1]
    df = np.array([totals.with_term[word] for word in term], np.int64)
    idf = np.log1p((totals.items - df + 0.5) / (df + 0.5))
    norm = K1 * (1 - B + B * lengths / totals.mean_length) if len(split) else lengths
    weight = idf[terms] * tf * (K1 + 1) / (tf + norm[item])
    weight /= np.bincount(item, weight, len(split))[item]
    # Each item's most common terms, worth a third of the threshold at most,
    # cannot find it alone; the other terms are the telling ones.
    order = np.lexsort((-df[terms], item))
    run = np.cumsum(weight[order])
    before = np.concatenate([[0], run])[np.searchsorted(item[order], item[order])]
    telling = np.zeros(len(term))
    rare = order[run - before > threshold / 3]
    np.maximum.at(telling, terms[rare], weight[rare])
    best = np.zeros((len(term), -(-len(split) // block_items)), np.float32)
    np.maximum.at(best, (terms, item // block_items), weight)
    return ItemIndex(term, [i for i, _, _ in split], [(shingles(q), shingles(a)) for _, q, a in split],
                     np.searchsorted(terms, np.arange(len(term) + 1)), item, weight, telling, best, block_items,
                     totals.longest, threshold)


def find_items(texts: list[str], index: ItemIndex, overlap: float = 0.8) -> list[list[dict]]:
    """Items whose question and answer appear in each text, with the best score over its passages."""
    words = [WORD.findall(t.lower()) for t in texts]
    found: list[dict] = [{} for _ in texts]
    if not index.item_ids:
        return [[] for _ in texts]
    sizes = np.array([len(w) for w in words])
    ids = np.fromiter(map(index.term.get, chain.from_iterable(words), repeat(-1)), np.int32, sizes.sum())
    # One spare block after each text keeps passages inside it.
    blocks = -(-sizes // index.passage_block) + 1
    first_block = np.cumsum(blocks) - blocks
    known = np.flatnonzero(ids >= 0)
    doc = np.repeat(np.arange(len(texts)), sizes)[known]
    block = first_block[doc] + (known - (np.cumsum(sizes) - sizes)[doc]) // index.passage_block
    ids = ids[known]
    telling = np.bincount(block, index.telling[ids], blocks.sum() + 1)
    passages = np.flatnonzero(telling[:-1] + telling[1:] >= index.threshold * 2 / 3 - 1e-9)
    number = np.full(blocks.sum() + 2, -1)
    number[passages] = np.arange(len(passages))
    own, previous = number[block], np.where(block > 0, number[block - 1], -1)
    key = np.sort(np.concatenate([p[p >= 0] * len(index.term) + ids[p >= 0] for p in (own, previous)]))
    key = key[np.concatenate([[True], key[1:] != key[:-1]])[:len(key)]]
    hits = index.search(key % len(index.term), key // len(index.term), len(passages))
    for passage, item, score in zip(*(h.tolist() for h in hits)):
        at = int(np.searchsorted(first_block, passages[passage], side="right")) - 1
        start = int(passages[passage] - first_block[at]) * index.passage_block
        here = shingles(words[at][start:start + 2 * index.passage_block])
        text = " ".join(words[at][start:start + 2 * index.passage_block])
        shares = [_share(part, here, text) for part in index.parts[item]]
        if min(shares) >= overlap and score > found[at].get(item, (0,))[0]:
            found[at][item] = (score, *shares)
    return [[{"item_id": index.item_ids[i], "score": s, "question_overlap": q, "answer_overlap": a}
             for i, (s, q, a) in sorted(f.items())] for f in found]


def _share(part: set, here: set, text: str) -> float:
    """Share of the shingles of a question or answer that a passage has; 1 for an absent part."""
    if len(part) == 1:  # may be shorter than the passage's shingles
        return float(f" {' '.join(next(iter(part)))} " in f" {text} ")
    return len(part & here) / len(part) if part else 1.0


def find_test_items(docs: DataFrame, items: DataFrame, items_per_index: int = 2048) -> DataFrame:
    """``docs`` with ``test_items``: the items of ``items (item_id, text)`` that each whole text contains.

    The item table is the query set. It is indexed in lots of
    ``items_per_index``, which bounds what each task holds; every lot is
    searched in all documents, with scores from totals over all items. Items and documents with NULL text have no
    words and match nothing; an existing column ``test_items`` is replaced.
    """
    rows = items.select("item_id", "text").where("text IS NOT NULL").distinct().orderBy("item_id", "text").toPandas()
    split = split_items([(None if pd.isna(i) else int(i), *question_and_answer(t)) for i, t in zip(rows["item_id"], rows["text"])])
    totals = item_totals(split)
    out = docs.drop("test_items").withColumn("test_items", F.array().cast(MATCH_SQL))
    for first in range(0, len(split), items_per_index):
        out = out.mapInArrow(_searcher(build_index(split[first:first + items_per_index], totals)), out.schema)
    return out


def _searcher(index: ItemIndex):
    def search(batches):
        for batch in batches:
            at = batch.schema.get_field_index("test_items")
            earlier = batch.column(at).to_pylist()
            texts = [t or "" for t in batch.column("text").to_pylist()]
            now = [a + b for a, b in zip(earlier, (f for lot in lots(texts) for f in find_items(lot, index)))]
            yield batch.set_column(at, batch.schema.field(at), pa.array(now, batch.schema.field(at).type))
    return search


def contaminated_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, score, question_overlap, answer_overlap`` for each test item in each document."""
    return find_test_items(docs.select("doc_id", "text"), items).select("doc_id", F.explode("test_items").alias("i")).select(
        "doc_id", "i.*")


def without_test_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no test item."""
    return find_test_items(docs, items).where(F.size("test_items") == 0).drop("test_items")
