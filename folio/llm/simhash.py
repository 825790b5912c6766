"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Candidates come from the pigeonring principle. The eight bytes of two
fingerprints form a ring. If they differ in at most ``max_bits`` bits, then
from some byte on, the differences in the first 1, 2, ... 8 bytes all stay
within ``max_bits / 8`` for each byte. So the first few bytes of such a chain
are equal, and the next few hold at most one difference: all but one of them
are equal too. Fingerprints that agree there meet in a bucket, where the whole
chain is checked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.storage import stored
from folio.operators.components import connected_components

BYTES = 8
BUCKET_ROWS = 4096
BITS_SET = np.array([bin(b).count("1") for b in range(256)], np.uint8)


def simhash(text: str, shingle: int = 3) -> int:
    """Fingerprint of the word shingles of a text, lower-cased in A-Z; 0 without words.

    A bit is set if it is set in more than half of the XXH64 hashes (seed 42)
    of all shingles, repeats included. Fewer words than ``shingle`` make one.
    """
    import xxhash

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    parts = zip(*(words[k:] for k in range(shingle))) if len(words) > shingle else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(p), 42) for p in parts], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):  # bounds the memory that a very long text takes
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, text_hash, bits``: the fingerprint of each whole text as a signed 64-bit integer.

    NULL text counts as empty. ``text_hash`` tells rows that share an id apart.
    """
    def measure(batches):
        for batch in batches:
            values = [simhash(t or "", shingle) for t in batch.column("text").to_pylist()]
            bits = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), bits],
                                             ["doc_id", "text_hash", "bits"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(measure, "doc_id long, text_hash long, bits long")


def ring_masks(max_bits: int) -> list[tuple[int, int]]:
    """(first byte, mask of the bytes that must agree) of every bucket that close fingerprints can share."""
    if not 0 <= max_bits < BYTES:
        raise ValueError("max_bits must be from 0 to 7")
    budget = [k * max_bits // BYTES for k in range(1, BYTES + 1)]
    equal, one = budget.count(0), budget.count(0) + budget.count(1)
    masks = []
    for start in range(BYTES if max_bits else 1):
        for skipped in range(equal, one) if one > equal else [None]:
            kept = [(start + k) % BYTES for k in range(one) if k != skipped]
            masks.append((start, sum(255 << (8 * b) for b in kept)))
    return masks


def close_in_ring(x: np.ndarray, y: np.ndarray, start: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether the differences of each pair stay within the budget all along the chain from byte ``start``."""
    differing = x ^ y
    left = np.arange(len(x))
    total = np.zeros(len(x), np.int64)
    for k in range(BYTES):
        byte = (differing[left] >> (8 * ((start[left] + k) % BYTES)).astype(np.uint64)) & np.uint64(255)
        total[left] += BITS_SET[byte]
        left = left[total[left] <= (k + 1) * max_bits // BYTES]
    out = np.zeros(len(x), bool)
    out[left] = True
    return out


def bucket_links(bucket: np.ndarray, start: np.ndarray, bits: np.ndarray, max_bits: int,
                 small: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all close fingerprints of each bucket; rows of a bucket lie together.

    Buckets of up to ``small`` rows are compared pair by pair. In larger ones
    each reached fingerprint is compared with those not yet reached, which
    gives fewer links than rows.
    """
    edges = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]]))
    sizes = np.diff(edges)
    left, right = [], []
    rows = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= small), sizes))
    for k in range(1, small):
        rows = rows[rows + k < len(bucket)]
        rows = rows[bucket[rows] == bucket[rows + k]]
        if not len(rows):
            break
        near = rows[close_in_ring(bits[rows], bits[rows + k], start[rows], max_bits)]
        left.append(bits[near])
        right.append(bits[near + k])
    for first, size in zip(edges[:-1][sizes > small], sizes[sizes > small]):
        rest, reached = bits[first:first + size], []
        while len(rest):
            node = reached.pop() if reached else None
            if node is None:
                node, rest = rest[0], rest[1:]
            near = close_in_ring(np.full(len(rest), node), rest, np.full(len(rest), start[first]), max_bits)
            found, rest = rest[near], rest[~near]
            left.append(np.full(len(found), node))
            right.append(found)
            reached.extend(found)
    empty = np.zeros(0, np.uint64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def near_links(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``src, dst`` between distinct fingerprints ``bits`` that connect all within ``max_bits`` bits.

    A bucket with over 4096 rows is dealt into parts, and each pair of parts is
    one unit of work, so that no bucket is too large for a task.
    """
    masks = F.array(*[F.struct(F.lit(start).alias("start"), F.lit(mask - (1 << 64) if mask >> 63 else mask).alias("mask"))
                      for start, mask in ring_masks(max_bits)])
    keyed = (distinct.select("bits", F.explode(masks).alias("m"))
             .select("bits", F.col("m.start").alias("start"),
                     F.xxhash64("m.start", "m.mask", F.col("bits").bitwiseAND(F.col("m.mask"))).alias("bucket")))
    parts = (keyed.groupBy("bucket").count().where(F.col("count") > BUCKET_ROWS)
             .select("bucket", F.ceil(F.col("count") / BUCKET_ROWS).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("bits"), F.col("parts"))
    pairs = F.transform(F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: k != F.col("own")),
                        lambda k: F.xxhash64("bucket", F.least("own", k), F.greatest("own", k)))
    dealt = (keyed.join(parts, "bucket", "left").withColumn("own", own.cast("int"))
             .select("bits", "start", F.explode(F.when(F.col("parts") > 1, pairs).otherwise(F.array("bucket")))
                     .alias("bucket")))

    def link(batches):
        carried = None
        for batch in batches:
            now = [batch.column(c).to_numpy() for c in ("bucket", "start", "bits")]
            if carried is not None:
                now = [np.concatenate(x) for x in zip(carried, now)]
            last = int(np.searchsorted(now[0], now[0][-1])) if len(now[0]) else 0
            carried = [x[last:] for x in now]  # the last bucket may go on in the next batch
            yield linked([x[:last] for x in now])
        if carried is not None:
            yield linked(carried)

    def linked(columns):
        bucket, start, bits = columns
        src, dst = bucket_links(bucket, start.astype(np.int64), bits.view(np.uint64), max_bits)
        return pa.RecordBatch.from_arrays([pa.array(src.view(np.int64)), pa.array(dst.view(np.int64))], ["src", "dst"])

    return (dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(link, "src long, dst long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, text_hash, fingerprint, component_id, component`` for every row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the smallest
    ``doc_id`` reachable over fingerprints that differ in at most ``max_bits``
    bits. Exact copies share a fingerprint and are compared once. Texts without
    words have fingerprint zero and are linked like any other. NULL ids are
    kept, but never name a component that has another id. ``component`` is the
    lowest fingerprint of the component, as a signed integer: unlike
    ``component_id`` it is unique where ids are NULL or shared by several texts.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct, max_bits))
    linked = distinct.join(groups.withColumnRenamed("node", "bits"), "bits", "left")
    linked = linked.withColumn("component", F.coalesce("component", "bits"))
    names = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = linked.join(names, "component").select("bits", "component_id", "component")
    return marked.join(classes, "bits").select(
        "doc_id", "text_hash", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", "component")


def keep_one_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when every group of near duplicates keeps one document.

    The document with the smallest id of a group stays; of repeated rows, one.
    """
    keep = groups.groupBy("component").agg(F.min(F.struct("doc_id", "text_hash")).alias("k")).select("k.*")
    marked = docs.withColumn("_hash", F.xxhash64("text"))
    same = marked["doc_id"].eqNullSafe(keep["doc_id"]) & (marked["_hash"] == keep["text_hash"])
    return marked.join(keep, same, "left_semi").dropDuplicates(["doc_id", "_hash"]).drop("_hash")
