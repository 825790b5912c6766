"""Remove passages that occur more than once in a corpus, wherever they start.

A window is a fixed number of consecutive words of one document. Three passes:

1. Every task counts windows in a small sketch, and the sketches are added up.
   A window is counted by its anchor, the word sequence inside it with the
   least hash. Neighbouring windows share an anchor, so about a ninth of the
   windows is counted, and equal windows have equal anchors: the merged sketch
   overestimates a window's count and never underestimates it.
2. Only windows that the sketch takes for repeated are shuffled, as 96-bit
   hashes, and grouped exactly.
3. The places found go back to their documents, which lose the covered words.

The sketch grows with the corpus up to ``max_cells``. Beyond that it lets more
windows through to the second pass; the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.tokens import lots

BLOCK_BITS = 20  # the sketch is merged in blocks of about a million cells
GROUP_WINDOWS = 1 << 20
GROUP_CHARS = 8 << 20
FLUSH = 4_000_000

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _B
    return x ^ (x >> np.uint64(29))


def word_hashes(texts: list[str], seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word; words are separated by ASCII white space."""
    parts = [t.encode() for t in texts]
    blob = np.frombuffer(b" ".join([b"", *parts, b""]), np.uint8)
    inside = (blob != 32) & ((blob < 9) | (blob > 13))
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    # Each word's bytes times powers of an odd number by their place in the word, added up.
    places = np.arange(len(blob)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(blob)]])))
    powers = np.cumprod(np.full(int((ends - starts).max()) + 1, _A + np.uint64(2 * seed), np.uint64))
    values = np.where(inside, (blob + np.uint64(1)) * powers[np.minimum(places, len(powers) - 1)], np.uint64(0))
    owner = np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), starts, side="left")
    return _mix(np.add.reduceat(values, starts)), owner


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each place on, put together from sequences of 1, 2, 4, ... words."""
    out, done, power, size = None, 0, words, 1
    while True:
        if length & size:
            rest = power[done:]
            out = rest if out is None else _mix(out[:len(rest)] * _A + rest)
            done += size
        if done == length:
            return out
        power = _mix(power[:-size] * _A + power[size:]) if len(power) > size else power[:0]
        size *= 2


def _slide(x: np.ndarray, span: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over ``span`` neighbours, a power of two."""
    step = 1
    while step < span:
        x = pick(x[:-step], x[step:])
        step *= 2
    return x


class Windows:
    """All windows of some texts: their first word, anchor and exact hash."""

    def __init__(self, texts: list[str], window: int):
        self.texts, self.window = texts, window
        self.span = 1 << max(0, (window // 2).bit_length() - 1)  # anchors to choose from in a window
        self.words, self.owner = word_hashes(texts, 0)
        n = max(0, len(self.words) - window + 1)
        self.whole = self.owner[:n] == self.owner[window - 1:]  # windows across two texts do not count
        self.candidates = sequence_hashes(self.words, window - self.span + 1) if n else self.words[:0]
        self.anchors = np.where(self.whole, _slide(self.candidates, self.span, np.minimum), np.uint64(0)) if n else self.words[:0]

    def chosen_anchors(self) -> np.ndarray:
        """The hash of each place that is the anchor of some window."""
        if not len(self.anchors):
            return self.anchors
        none = np.zeros(self.span - 1, np.uint64)
        highest = _slide(np.concatenate([none, self.anchors, none]), self.span, np.maximum)
        return self.candidates[(highest == self.candidates) & (highest > 0)]

    def exact(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two independent hashes, of 64 and 32 bits, of the windows at ``at``."""
        other, _ = word_hashes(self.texts, 1)
        return (sequence_hashes(self.words, self.window)[at],
                (sequence_hashes(other, self.window)[at] >> np.uint64(32)).astype(np.uint32))


def _cells(anchors: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The two sketch cells of each anchor, in separate halves of the sketch."""
    mixed = _mix(anchors + _A)
    mask = np.uint64(cells - 1)
    return (mixed & mask).astype(np.int64), ((mixed >> np.uint64(32)) & mask).astype(np.int64) + cells


def _by_group(group: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """(group, bytes of each column) for each group, rows in their old order."""
    order = np.argsort(group, kind="stable")
    group = group[order]
    cuts = np.flatnonzero(np.diff(group)) + 1
    parts = [np.split(c[order], cuts) for c in columns]
    for k, at in enumerate([0, *cuts.tolist()] if len(group) else []):
        yield int(group[at]), *(p[k].tobytes() for p in parts)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def merged_sketch(texts: DataFrame, window: int, cells: int) -> np.ndarray:
    """Bits of the cells that were counted at least twice over all ``texts``; at most ``cells / 4`` bytes."""
    schema = pa.schema([("block", pa.int32()), ("cells", pa.binary())])

    def count(batches):
        def sparse(found):
            # A cell met more often in this task counts twice, which is all that matters.
            cell, times = np.unique(np.concatenate(found), return_counts=True)
            cell = np.repeat(cell, np.minimum(times, 2))
            return _batch(list(_by_group(cell >> BLOCK_BITS, (cell & ((1 << BLOCK_BITS) - 1)).astype(np.uint32))), schema)

        found, size = [], 0
        for batch in batches:
            for lot in lots(batch.column("text").to_pylist()):
                chosen = Windows(lot, window).chosen_anchors()
                found += _cells(chosen, cells)
                size += len(chosen)
                if size > FLUSH:
                    yield sparse(found)
                    found, size = [], 0
        if size:
            yield sparse(found)

    def merge(batches):
        block, counts = None, np.zeros(1 << BLOCK_BITS, np.uint8)
        repeated = lambda: _batch([(block, np.packbits(counts > 1, bitorder="little").tobytes())], schema)
        for batch in batches:
            for this, data in zip(batch.column("block").to_pylist(), batch.column("cells").to_pylist()):
                if this != block:
                    if block is not None:
                        yield repeated()
                    block, counts = this, np.zeros(1 << BLOCK_BITS, np.uint8)
                cell = np.frombuffer(data, np.uint32)
                again = cell[1:][cell[1:] == cell[:-1]]
                counts[cell] = np.minimum(counts[cell] + 1, 2)
                counts[again] = 2
        if block is not None:
            yield repeated()

    layout = "block int, cells binary"
    blocks = (texts.select("text").mapInArrow(count, layout).repartition("block").sortWithinPartitions("block")
              .mapInArrow(merge, layout).collect())
    bits = np.zeros(max(2 * cells, 1 << BLOCK_BITS) // 8, np.uint8)
    for row in blocks:
        at = row["block"] << (BLOCK_BITS - 3)
        bits[at:at + (1 << (BLOCK_BITS - 3))] = np.frombuffer(row["cells"], np.uint8)
    return bits


def _estimated_repeated(windows: Windows, bits: np.ndarray, cells: int) -> np.ndarray:
    """Places of the windows whose anchor the sketch has counted at least twice."""
    at = np.flatnonzero(windows.whole)
    seen = [(bits[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 for cell in _cells(windows.anchors[at], cells)]
    return at[(seen[0] & seen[1]) > 0]


def repeated_windows(texts: DataFrame, window: int, cells: int, groups: int, homes: int) -> DataFrame:
    """``_home, keys, places``: every window that starts at least twice, for the document ``_key`` and first word.

    Windows repeated within one lot of texts are settled there, so a passage
    that a third of all documents share reaches the exact count as one row per
    lot.
    """
    shared = texts.sparkSession.sparkContext.broadcast(merged_sketch(texts, window, cells))
    asked = pa.schema([("group", pa.int32()), ("h", pa.binary()), ("g", pa.binary()), ("keys", pa.binary()),
                       ("places", pa.binary()), ("twice", pa.binary())])
    found = pa.schema([("_home", pa.int32()), ("keys", pa.binary()), ("places", pa.binary())])

    def ask(batches):
        for batch in batches:
            keys, texts_, at_row = batch.column("_key").to_numpy(), batch.column("text").to_pylist(), 0
            for lot in lots(texts_):
                windows = Windows(lot, window)
                at = _estimated_repeated(windows, shared.value, cells)
                if len(at):
                    owner = windows.owner[at]
                    first = np.searchsorted(windows.owner, owner, side="left")
                    h, g = windows.exact(at)
                    order = np.lexsort((g, h))
                    new = np.append(True, (np.diff(h[order]) != 0) | (np.diff(g[order]) != 0))
                    times = np.diff(np.append(np.flatnonzero(new), len(order)))
                    twice = np.zeros(len(at), np.uint8)
                    twice[order] = np.repeat(times > 1, times)
                    ahead = np.zeros(len(at), bool)
                    ahead[order] = new
                    key, place = keys[at_row + owner], (at - first).astype(np.int32)
                    # One window of each kind is counted over all texts; the others are known to be repeated.
                    rows = [(k, *data) for k, *data in _by_group(
                        (h[ahead] >> np.uint64(33)).astype(np.int64) % groups, h[ahead], g[ahead], key[ahead], place[ahead],
                        twice[ahead])]
                    if not ahead.all():
                        rows += [(k % groups, b"", b"", *data, b"") for k, *data in
                                 _by_group(key[~ahead] % homes, key[~ahead], place[~ahead])]
                    yield _batch(rows, asked)
                at_row += len(lot)

    def answer(batches):
        def settle(parts):
            h, g, keys, places, twice = (np.frombuffer(b"".join(p), t) for p, t in zip(
                zip(*parts), (np.uint64, np.uint32, np.int64, np.int32, np.uint8)))
            order = np.lexsort((g, h))
            new = np.append(True, (np.diff(h[order]) != 0) | (np.diff(g[order]) != 0))
            starts = np.flatnonzero(new)
            times = np.diff(np.append(starts, len(order)))
            repeated = np.zeros(len(h), bool)
            repeated[order] = np.repeat((times > 1) | (np.maximum.reduceat(twice[order], starts) > 0), times)
            return list(_by_group(keys[repeated] % homes, keys[repeated], places[repeated]))

        group, parts = None, []
        for batch in batches:
            for this, *data in zip(*(batch.column(n).to_pylist() for n in asked.names)):
                if this != group and parts:
                    if rows := settle(parts):
                        yield _batch(rows, found)
                    parts = []
                group = this
                if data[0]:
                    parts.append(data)
                else:
                    home = int(np.frombuffer(data[2], np.int64, 1)[0] % homes)
                    yield _batch([(home, data[2], data[3])], found)
        if parts and (rows := settle(parts)):
            yield _batch(rows, found)

    return (texts.select("_key", "text")
            .mapInArrow(ask, "group int, h binary, g binary, keys binary, places binary, twice binary")
            .repartition("group").sortWithinPartitions("group")
            .mapInArrow(answer, "_home int, keys binary, places binary"))


def remove_repeated(docs: DataFrame, window: int = 35, max_cells: int = 1 << 29) -> DataFrame:
    """``doc_id, text, n_words, n_removed``: documents without the words of any window that also starts elsewhere.

    Elsewhere includes the same document. All windows are judged on the input.
    ``text`` has the kept words with one space between. NULL and empty texts
    have no words; texts shorter than a window stay whole; repeated rows are
    copies of each other; other columns of ``docs`` are ignored. ``max_cells``
    bounds the sketch, of which ``max_cells / 4`` bytes reach the Spark driver
    and every worker.
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("_key", F.expr("xxhash64(text, doc_id) & 9223372036854775807"))
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    cells = min(max_cells, 1 << max(BLOCK_BITS - 1, (chars // 12).bit_length()))
    groups, homes = 1 + chars // (6 * GROUP_WINDOWS), 1 + chars // GROUP_CHARS
    windows = repeated_windows(texts, window, cells, groups, homes)

    def clean(rows: pa.Table, repeated: pa.Table) -> pa.Table:
        keys, places = (np.frombuffer(b"".join(repeated.column(n).to_pylist()), t)
                        for n, t in (("keys", np.int64), ("places", np.int32)))
        order = np.argsort(keys, kind="stable")
        keys, places = keys[order], places[order]
        own = rows.column("_key").to_numpy()
        first, last = np.searchsorted(keys, own, side="left"), np.searchsorted(keys, own, side="right")
        texts_, counts, removed = [], [], []
        for text, a, b in zip(rows.column("text"), first.tolist(), last.tolist()):
            words = text.as_py().encode().split()
            counts.append(len(words))
            if a < b:
                steps = np.zeros(len(words) + 1, np.int64)
                at = np.unique(places[a:b])
                steps[at] += 1
                steps[at + window] -= 1
                words = [words[k] for k in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()]
            removed.append(counts[-1] - len(words))
            texts_.append(b" ".join(words).decode())
        return pa.table({"doc_id": rows.column("doc_id"), "text": pa.array(texts_, pa.string()),
                         "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())})

    homed = texts.withColumn("_home", (F.col("_key") % homes).cast("int"))
    return (homed.groupBy("_home").cogroup(windows.groupBy("_home"))
            .applyInArrow(clean, "doc_id long, text string, n_words long, n_removed long"))
