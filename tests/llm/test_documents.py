"""Operators over documents against plain Python, on small rows with odd cases."""

import os
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from folio.llm import (decontaminate, findings, packing, quality_pairs, quality_rules, secrets, simhash, text_statistics,
                       token_files)

COLUMNS = "doc_id long, text string, source string, bits int, kept int"
PROSE = "The quick brown fox jumps over the lazy dog while seven wizards quietly pack their bags near home ."
# Made-up rows; the hexadecimal digits are no real credential.
ROWS = [
    (1, PROSE, "a"), (2, PROSE, "a"), (2, PROSE, "a"), (3, PROSE.upper(), None), (4, None, "b"), (5, "", "b"), (6, " \n\t ", "b"),
    (7, "one", "b"), (8, "one two", "b"), (9, "same words here and now " * 50, "c"), (10, "### &&& *** ||| " * 9, "c"),
    (11, "line with words\nline with words\n\n\nother line", "c"), (None, "no id at all but some words in a row here", "c"),
    (12, PROSE + ' token = "da39a3ee5e6b4b0d3255bfef95601890afd80709" ' + PROSE, "src1"),
    (13, "ünïcödé wörds 日本語 \u00a0 and more of them, repeated repeated", "d"), (14, "w" * 50_000, "d"),
    (15, " ".join(f"w{k % 977}" for k in range(30_000)), "d"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with columns whose names clash with results."""
    return spark.createDataFrame([(*r, 0, 0) for r in ROWS], COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def tokenizer(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def plain_statistics(text):
    """Counts straight from their definition."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    times = Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_statistics_match_their_definition():
    rng = np.random.default_rng(1)
    texts = [r[1] for r in ROWS] + [" ".join(f"w{k}" for k in rng.integers(0, 6, 200)) for _ in range(30)]
    for text in texts:
        assert text_statistics.statistics(text)[:5] == plain_statistics(text)


def labelled(spark, n=300):
    """Made-up labelled documents: prose, and prose drowned in symbols."""
    rng = np.random.default_rng(2)
    texts = [" ".join(f"{w}{'#$' if k % 4 == 0 else ''}" for w in rng.choice(PROSE.split() + list("abcdefgh"), int(rng.integers(12, 60)))) for k in range(n)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    return docs, spark.createDataFrame([(k, int(k % 4 != 0)) for k in range(n)], "doc_id long, quality int")


def test_quality_rules(spark, docs, empty):
    trees = quality_rules.fit_quality_trees(*labelled(spark))
    rows = quality_rules.apply_quality_rules(docs, trees).collect()
    assert len(rows) == len(ROWS)
    texts = defaultdict(list)
    for i, t, _ in ROWS:
        texts[i].append(t)
    for r in rows:
        stats = tuple(r[c] for c in text_statistics.COUNTS)
        assert stats == plain_statistics(texts[r["doc_id"]][0])
        assert r["base_failed"] == (stats[0] < 10 or 100 * stats[4] > 20 * stats[0])
        assert not (r["kept"] and r["base_failed"])
    assert {r["doc_id"]: r["kept"] for r in rows}[1] and not {r["doc_id"]: r["kept"] for r in rows}[10]
    assert quality_rules.apply_quality_rules(empty, trees).count() == 0
    assert quality_rules.fit_quality_trees(empty, labelled(spark)[1]).score(np.zeros((2, len(text_statistics.FEATURES)))).shape == (2,)


def test_trees_fall_along_chosen_features():
    rng = np.random.default_rng(4)
    x = rng.random((2000, 3))
    y = (np.sin(9 * x[:, 0]) + x[:, 1] - x[:, 2] + rng.normal(0, 0.5, 2000) > 0).astype(int)
    trees = quality_rules.fit_trees(x, y, (0, 2))
    line = np.tile(rng.random((50, 1, 3)), (1, 40, 1))
    for feature in (0, 2):
        points = line.copy()
        points[:, :, feature] = np.linspace(0, 1, 40)
        scores = trees.score(points.reshape(-1, 3)).reshape(50, 40)
        assert (np.diff(scores, axis=1) <= 1e-9).all()
    assert ((trees.score(x) > 0) == y).mean() > 0.7


def test_pair_scores(spark, docs, empty):
    model = quality_pairs.fit_quality_pairs(*labelled(spark))
    rows = {r["doc_id"]: r for r in quality_pairs.score_quality(docs, model).collect()}
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5) for r in rows.values())
    assert rows[1]["score"] > rows[10]["score"] and rows[10]["predicted"] == 0
    held_docs, held_labels = labelled(spark, 500)
    scored = quality_pairs.score_quality(held_docs.where("doc_id >= 300"), model).join(held_labels, "doc_id").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in scored]) > 0.95
    nothing = quality_pairs.fit_quality_pairs(empty, labelled(spark)[1])
    assert {r["score"] for r in quality_pairs.score_quality(docs, nothing).collect()} == {0.5}


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    parts = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, bits):
    """Lowest position reachable over links of at most ``bits`` differing bits."""
    lowest = list(range(len(values)))
    moved = True
    while moved:
        moved = False
        for a in range(len(values)):
            for b in range(a):
                if (values[a] ^ values[b]).bit_count() <= bits and lowest[a] != lowest[b]:
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
                    moved = True
    return lowest


def test_near_duplicates(spark, docs, empty):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(ROWS)
    expected = {r[0]: f"{plain_simhash(r[1]):016x}" for r in ROWS}
    assert all(r["fingerprint"] == expected[r["doc_id"]] for r in rows)
    groups = {r["doc_id"]: r["component_id"] for r in rows}
    assert groups[1] == groups[2] == groups[3] == 1 and groups[4] == groups[5] == groups[6] == 4
    kept = simhash.keep_one_each(docs, simhash.near_duplicates(docs)).collect()
    assert Counter(r["doc_id"] for r in kept) == Counter({c: 1 for c in groups.values()})
    assert simhash.near_duplicates(empty).count() == 0


def test_groups_without_own_ids_keep_one_document_each(spark):
    texts = [" ".join(f"{w}{k}" for k in range(40)) for w in ("ash", "birch", "cedar", "elm", "fir")]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (7, texts[3]), (7, texts[4]), (8, texts[4])]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.keep_one_each(frame, simhash.near_duplicates(frame)).collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept) == Counter(
        [(None, texts[0]), (None, texts[1]), (None, texts[2]), (7, texts[3]), (7, texts[4])])


@pytest.mark.parametrize("bits", [0, 1, 3, 5])
def test_ring_links_lose_nothing(spark, bits):
    from folio.operators.components import connected_components
    rng = np.random.default_rng(bits)
    values = {int(v) for v in rng.integers(0, 2**64, 60, dtype=np.uint64)}
    for v in list(values):  # chains of neighbours at all distances, and one dense group
        for _ in range(4):
            v ^= sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 8), replace=False))
            values.add(v)
    values |= {int(v) for v in rng.integers(0, 256, 80, dtype=np.uint64)}
    values = sorted(values)
    signed = [v - 2**64 if v >> 63 else v for v in values]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "bits long"), bits)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    wanted = plain_groups(values, bits)
    pairs = lambda of: {frozenset(g) for g in of.values() if len(g) > 1}
    a, b = defaultdict(set), defaultdict(set)
    for v, s, w in zip(values, signed, wanted):
        a[w].add(s)
        b[found.get(s, s)].add(s)
    assert pairs(a) == pairs(b)


def test_large_buckets_are_dealt_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 40)
    rows = [(k,) for k in range(512)]
    from folio.operators.components import connected_components
    found = connected_components(simhash.near_links(spark.createDataFrame(rows, "bits long"), 1)).collect()
    assert len(found) == 512 and {r["component"] for r in found} == {0}


def test_benchmark_items(spark, docs, empty):
    # Made-up test items, some of them hidden in longer documents.
    rng = np.random.default_rng(5)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrs"]
    sentence = lambda n: " ".join(rng.choice(words, n)).capitalize() + "."
    items = [(k, sentence(int(rng.integers(8, 30))) + (" " + sentence(4) if k % 3 else "")) for k in range(60)]
    items += [(60, None), (61, ""), (62, items[0][1])]
    texts = []
    for k in range(80):
        text = " ".join(sentence(12) for _ in range(int(rng.integers(1, 30))))
        if k % 2 == 0:
            cut = int(rng.integers(0, len(text)))
            text = f"{text[:cut]}\n{items[k % 60][1].upper() if k % 4 else items[k % 60][1]}\n{text[cut:]}"
        texts.append((k, text))
    frame = spark.createDataFrame(texts, "doc_id long, text string").unionByName(docs.select("doc_id", "text"))
    bench = spark.createDataFrame(items, "item_id long, text string")
    normal = lambda t: f" {' '.join(re.findall(r'\w+', t.lower()))} "
    wanted = {(d, i) for d, t in texts for i, x in items if x and normal(x) in normal(t)}
    for lot in (2048, 25):
        found = decontaminate.find_test_items(frame, bench, items_per_index=lot).selectExpr("doc_id", "inline(test_items)")
        assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == wanted
    assert decontaminate.without_test_items(frame.where("doc_id < 80"), bench).count() > 0
    assert decontaminate.contaminated_documents(empty, bench).count() == 0
    assert decontaminate.without_test_items(docs, bench.where("false")).count() == len(ROWS)


def test_item_scores_do_not_depend_on_the_lot(spark):
    rng = np.random.default_rng(8)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmn"]
    items = [(k, " ".join(rng.choice(words[k // 10:k // 10 + 40], 30 + k))) for k in range(40)]
    texts = spark.createDataFrame([(k, t.split(" ", 4)[4]) for k, t in items], "doc_id long, text string")  # lacks four words
    bench = spark.createDataFrame(items, "item_id long, text string")
    whole, parts = ({(r["doc_id"], r["item_id"], round(r["score"], 9)) for r in decontaminate.find_test_items(
        texts, bench, items_per_index=n).selectExpr("doc_id", "inline(test_items)").collect()} for n in (2048, 10))
    assert whole == parts and len(whole) >= 30 and min(s for _, _, s in whole) < 1


def test_secrets(spark, docs, empty):
    forest = secrets.train_secret_forest(findings.starter_findings(spark))
    found = secrets.find_secrets(docs, forest).where("is_secret").collect()
    text = dict((i, t) for i, t, _ in ROWS)[12]
    assert [(r["doc_id"], text[r["start"]:r["start"] + r["length"]]) for r in found] == [(12, "da39a3ee5e6b4b0d3255bfef95601890afd80709")]
    masked = {(r["doc_id"], r["text"]) for r in secrets.mask_secrets(docs, forest).collect()}
    assert masked == {(i, t.replace("da39a3ee5e6b4b0d3255bfef95601890afd80709", secrets.MASK) if t else t) for i, t, _ in ROWS}
    assert secrets.mask_secrets(docs, forest).columns == docs.columns
    assert secrets.find_secrets(empty, forest).count() == 0
    # Made-up values between which the pieces must be put together again.
    many = " ".join(f'x{k} password = "Zq8{k}vT1xw9Lk2" commit {k:040x}' for k in range(50))
    row = spark.createDataFrame([(1, many, "a")], "doc_id long, text string, source string")
    spans = secrets.find_secrets(row, forest).orderBy("start").collect()
    assert len(spans) == 100 and all(many[r["start"]:][:3] == "Zq8" for r in spans[::2])


def test_secrets_behind_longer_names(spark):
    forest = secrets.train_secret_forest(findings.starter_findings(spark))
    # Made-up credentials under prefixed, suffixed and camel-case names, then harmless values.
    hidden = [('DB_PASSWORD="', "Tr0ub4dor&3", '"'), ("clientSecret: '", "uE7xkQz2LmN4vB", "'"), ("secret_key=", "Kq7ZpW2xVt5R", " "),
              ('"adminPasswordOld": "', "horseBattery!", '"'), ("export SMTP_PASSWORD=", "Sommer#24XY", "\n")]
    shown = [('token_file = "', "conf/names.json", '"'), ("tokenizer: ", "wordpieces", " "), ("the secretary: ", "Margarete", " "),
             ("userPassword = ", "request.form.get(name)", " "), ("", "x" * 20 + "1pwdab=", " ")]
    rows = [(k, f"Some text {a}{v}{z} and more", "src1") for k, (a, v, z) in enumerate(hidden + shown)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(frame, forest).collect()}
    for k, (a, v, z) in enumerate(hidden):
        assert masked[k] == f"Some text {a}{secrets.MASK}{z} and more"
    assert all(masked[k] == rows[k][1] for k in range(len(hidden), len(rows) - 1))


def test_path_tips_only_doubtful_credentials(spark):
    forest = secrets.train_secret_forest(findings.starter_findings(spark))
    # Made-up credentials: three strong ones and a simple one.
    strong = ['token = "da39a3ee5e6b4b0d3255bfef95601890afd80709"', "api_key: QK7AZ7ZLM2XVT5RPW3KD ", 'DB_PASSWORD="Tr0ub4dor&3"']
    rows = [(k, text, source) for k, text in enumerate([*strong, 'password = "gabcdkl4821"'])
            for source in ("src1", "docs/setup", "tests/fixtures/keys", "samples")]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"), forest).collect()
    assert len(found) == len(rows)
    assert all(r["is_secret"] == (r["doc_id"] < len(strong) or r["path"] == "src1") for r in found)


def test_secret_forest_on_held_out_findings(spark):
    labelled_rows = findings.starter_findings(spark).withColumn("n", __import__("pyspark").sql.functions.hash("value"))
    forest = secrets.train_secret_forest(labelled_rows.where("n % 3 <> 0"))
    from pyspark.sql import functions as F
    test = labelled_rows.where("n % 3 = 0").withColumn(
        "features", secrets.candidate_features(F.col("path"), F.col("before"), F.col("value"), F.col("after")))
    votes = sum((secrets._vote(t, F.col("features")) for t in forest), F.lit(0.0)) / len(forest)
    assert test.select(F.avg(((votes >= 0.5) == F.col("is_secret")).cast("int"))).first()[0] > 0.97


def ids_of(name, text):
    return Tokenizer.from_str(tokenizer(name)).encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files(spark, docs, empty, tmp_path):
    name = "word_bpe_49k.json"
    token_files.write_token_files(docs, str(tmp_path / "t"), tokenizer(name), 1, drops_space=True)
    rows = token_files.read_token_files(spark, str(tmp_path / "t")).withColumn("crc", token_files.ids_crc32("ids")).collect()
    rows.sort(key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == sorted((r[0] for r in ROWS), key=lambda i: (i is not None, i))
    expected, start = {i: ids_of(name, t) + [1] for i, t, _ in ROWS}, 0
    for r in rows:
        assert (r["start"], r["n_tokens"], r["crc"]) == (start, len(expected[r["doc_id"]]), crc(expected[r["doc_id"]]))
        start += r["n_tokens"]
    token_files.write_token_files(empty, str(tmp_path / "e"), tokenizer(name), 1, drops_space=True)
    assert token_files.read_token_files(spark, str(tmp_path / "e")).count() == 0


def test_packing(spark, docs, empty):
    name = "byte_bpe_50k.json"
    rows = packing.pack_documents(docs, tokenizer(name), 2, capacity=64).collect()
    expected = {i: ids_of(name, t) + [2] for i, t, _ in ROWS}
    places = defaultdict(list)
    for r in rows:
        assert r["ids_crc32"] == crc(expected[r["doc_id"]][r["start"]:r["start"] + r["length"]])
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for spans in places.values():
        spans.sort()
        assert [o for o, _ in spans] == [sum(n for _, n in spans[:k]) for k in range(len(spans))] and sum(n for _, n in spans) <= 64
    total = sum(len(expected[i]) for i, _, _ in ROWS)
    assert sum(r["length"] for r in rows) == total and len(places) <= -(-total // 64) + 1
    assert packing.pack_documents(empty, tokenizer(name), 2).count() == 0


def test_plan_equals_best_fit_over_documents():
    rng = np.random.default_rng(6)
    for capacity in (7, 30, 100):
        lengths = rng.integers(1, capacity + 1, 400)
        free: list[int] = []
        for n in sorted(lengths, reverse=True):  # one document at a time
            fits = [(room, k) for k, room in enumerate(free) if room >= n]
            if fits:
                free[min(fits)[1]] -= n
            else:
                free.append(capacity - n)
        plan = packing.plan_sequences(Counter(lengths.tolist()), capacity)
        last = max(int(first + (slots[k + 1][0] if k + 1 < len(slots) else Counter(lengths.tolist())[n]) - rank)
                   for n, slots in plan.items() for k, (rank, first, _) in enumerate(slots))
        assert last == len(free)
