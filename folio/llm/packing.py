"""Best-fit packing of documents into fixed-length token sequences.

The plan is made over the histogram of lengths: at most one count for each
length up to the sequence length, however many documents there are. Best fit
in order of falling length then works on whole groups of equal sequences.
Each document takes the planned place that matches its rank among the
documents of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from folio.llm.storage import stored
from folio.llm.tokens import ID, word_encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
RANK_ROWS = 50_000


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document; only the first may be shorter than ``capacity``."""
    first = n_tokens % capacity or min(n_tokens, capacity)
    return [(0, first), *((s, capacity) for s in range(first, n_tokens, capacity))]


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, drops_space: bool, capacity: int) -> DataFrame:
    """One row per piece of every encoded document with its end id; NULL text counts as empty."""
    def encode(batches):
        encoder = word_encoder(tokenizer_json, drops_space)
        end = np.array([end_id], ID).tobytes()
        for pdf in batches:
            rows = []
            for doc_id, ids in zip(pdf["doc_id"].tolist(), encoder.encode(pdf["text"].tolist())):
                ids += end
                rows += [(doc_id, k, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]))
                         for k, (start, length) in enumerate(cut(len(ids) // 4, capacity))]
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.assign(doc_id=out["doc_id"].astype("Int64"))

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(encode, PIECES))


def plan_sequences(histogram: dict[int, int], capacity: int) -> dict[int, np.ndarray]:
    """Best fit, longest first, over counts of lengths.

    Returns for each length rows of (first rank, sequence of that rank,
    offset): documents of the following ranks take the following sequences at
    the same offset. The number of rows depends on ``capacity``, not on the
    number of documents.
    """
    free: list[int] = []  # sorted room left, for which groups exist
    groups: dict[int, list[tuple[int, int]]] = {}  # room left -> (first sequence, number of sequences)
    slots: dict[int, list[tuple[int, int, int]]] = {}
    made = 0

    def add(room: int, first: int, n: int) -> None:
        if room not in groups:
            insort(free, room)
            groups[room] = []
        groups[room].append((first, n))

    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        slots[length] = []
        while left:
            at = bisect_left(free, length)
            if at == len(free):
                n = -(-left // (capacity // length))
                add(capacity, made, n)
                made += n
                at = bisect_left(free, length)
            room = free[at]
            first, n = groups[room].pop()
            each = min(room // length, left)  # best fit fills one sequence before it turns to the next
            used = min(n, left // each)
            if used < n:
                groups[room].append((first + used, n - used))
            elif not groups[room]:
                del groups[room], free[at]
            for k in range(each):
                slots[length].append((rank, first, capacity - room + k * length))
                rank += used
            left -= used * each
            if room > each * length:
                add(room - each * length, first, used)
    return {length: np.array(rows, np.int64) for length, rows in slots.items()}


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and gapless ``offset``.

    ``pieces`` must be a stored table with ``length`` from 1 to ``capacity``;
    an empty one gives an empty result and repeated rows each get a place.
    Ranks within a length are counted in slices of about 50,000 rows, so a
    length that most documents share is no single task's work.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity)
    slices = -(-max(counts.values(), default=1) // RANK_ROWS)
    sliced = pieces.withColumn("_slice", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(slices)).cast("int"))
    before = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    bases = sliced.groupBy("length", "_slice").count().select(
        "length", "_slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_slice").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = (sliced.withColumn("_rank", F.row_number().over(within) - 1).join(bases, ["length", "_slice"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        for value in np.unique(lengths):
            mine, slots = lengths == value, plan[int(value)]
            row = slots[np.searchsorted(slots[:, 0], ranks[mine], side="right") - 1]
            out[mine] = np.stack([row[:, 1] + ranks[mine] - row[:, 0], row[:, 2]], 1)
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return (ranked.withColumn("_place", place("length", "_rank"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, drops_space: bool = False,
                   capacity: int = 1024) -> DataFrame:
    """Encode, cut and pack whole documents: one row per piece with its sequence and offset.

    Columns: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    """
    pieces = stored(token_pieces(docs, tokenizer_json, end_id, drops_space, capacity), "token-pieces")
    return pack(pieces, capacity)
