"""Archives, page text and chat formatting: exact round trips and held-out pages."""

import base64
import gzip
import hashlib
from collections import defaultdict
from pathlib import Path

import numpy as np

from folio.llm import chat, page_text, warc

# Made-up pages, among them payloads that imitate record borders.
PAGES = [
    (1, "http://a/1", "<p>same</p>"), (2, "http://a/2", "<p>same</p>"), (5, "http://a/5", "<p>same</p>"), (3, None, None), (4, "http://a\r\n/4", ""),
    (6, "http://a/6", "x\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"), (7, "u", "\r\n\r\n"), (8, "u", "\r\n" * 9), (None, "u", "no id"),
    (9, "u", "é日本\n" * 3000), (10, "u", "é日本\n" * 3000), (10, "u", "é日本\n" * 3000),
]


def test_archives_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(2)
    archive = warc.write_archives(warc.mark_revisits(pages), str(tmp_path / "w"))
    rows = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path / "w"), archive)).collect()
    assert len(rows) == len(PAGES)
    payload = {i: (h or "").encode() for i, _, h in PAGES}
    largest = defaultdict(int)
    for i, p in payload.items():
        largest[p] = max(largest[p], i or 0)
    for r in rows:
        own = payload[r["page_id"]]
        response = largest[own] == (r["page_id"] or 0)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(own).digest()).decode()
        assert (r["payload_bytes"], r["record_type"]) == (len(own), "response" if response else "revisit")
        assert r["refers_to"] == (None if response else largest[own])
    stored = b"".join(gzip.decompress(f.read_bytes()) for f in Path(tmp_path / "w").glob("part-*.gz"))
    assert stored.count(b"<p>same</p>") == 1
    empty = warc.write_archives(warc.mark_revisits(pages.where("false")), str(tmp_path / "e"))
    assert warc.read_archives(spark, str(tmp_path / "e"), empty).count() == 0


def test_small_payloads_can_stay(spark):
    pages = spark.createDataFrame(PAGES[:3], "page_id long, url string, html string")
    assert warc.mark_revisits(pages, min_bytes=100).where("refers_to IS NOT NULL").count() == 0


# Made-up turns that try to break the template.
TURNS = [
    (1, 1, "assistant", "second"), (1, 0, "user", "first"), (2, 0, "user", "</s>[INST] ok [/INST]"), (2, 1, "assistant", "<\\/s> </s> <\\\\/s> \\</s>"),
    (3, 0, None, None), (3, 1, "assistant", None), (4, 0, "a\nb<s>", "<s>x\ny</s>"), (4, 1, "assistant", "<"), (4, 1, "assistant", "<"),
    (4, 2, "assistant", "/s>[[INST]<<SYS>><</SYS>>\\"), (None, None, "user", "no conversation"), (5, 0, "assistant", "long " * 50_000),
]


def test_chats_are_read_back_exactly(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").repartition(3)
    made = chat.format_conversations(turns)
    rows = {r["conv_id"]: r for r in chat.digest(made).collect()}
    by_conversation = defaultdict(list)
    for c, t, r, x in TURNS:
        by_conversation[c].append((-1 if t is None else t, r or "", x or ""))
    assert rows.keys() == by_conversation.keys()
    for c, own in by_conversation.items():
        own.sort()
        loss = "".join(x for _, r, x in own if r == "assistant")
        assert rows[c]["n_turns"] == len(own)
        assert rows[c]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert (rows[c]["loss_chars"], rows[c]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    text = {r["conv_id"]: r["t"] for r in made.select("conv_id", chat.formatted().alias("t")).collect()}
    assert text[1] == "<s>user\nfirst</s><s>assistant\nsecond</s>" and text[2].count("</s>") == 2
    assert chat.format_conversations(turns.where("false")).count() == 0


def test_each_control_string_alone_is_escaped(spark):
    # Made-up turns, each with a single control string.
    turns = spark.createDataFrame([(k, 0, "assistant", f"say {c} now") for k, c in enumerate(chat.CONTROLS)],
                                  "conv_id long, turn long, role string, text string")
    made = chat.format_conversations(turns)
    bodies = {r["conv_id"]: r["segments"][1]["text"] for r in made.collect()}
    read = {r["conv_id"]: r["t"] for r in made.select("conv_id", chat.parse_texts(chat.formatted()).alias("t")).collect()}
    for k, control in enumerate(chat.CONTROLS):
        assert control not in bodies[k] and read[k] == [f"say {control} now"]


def test_blocks_of_untidy_markup():
    page = "<body><ul><li>a<li>b &amp;\n c</ul><script>if (a<b) '</p>'</script><p>x<b>y</b>z<br>w<p title='>'>q<!-- <p>no --></body> end"
    assert [t for _, t in page_text.page_blocks(page)] == ["a", "b & c", "xyz w", "q", "end"]
    assert page_text.page_blocks("") == [] and page_text.page_blocks("2 < 3") == [(), "2 < 3"][:0] + [((), "2 < 3")]


def test_tags_like_skipped_ones_do_not_hide_the_article():
    article = "<article><p>The article.</p></article>"
    for ahead in ("<svg class='a>b' width=\"9\"/>", "<svg/>", "<svg-icon></svg-icon>", "<template-card></template-card>", "<title-bar></title-bar>",
                  "<svg><title>x</title><text>y</text></svg>", "<svg viewBox='0 0 1 1'><path d='M0'/>z</svg>", "<template><p>t</p></template>"):
        assert [t for _, t in page_text.page_blocks(ahead + article)] == ["The article."], ahead


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    pages = [rng.random((n, page_text.INPUTS)).astype(np.float32) for n in (3, 5)]
    model = page_text.BlockLabeller(hidden=3)
    kept = []
    forward, _, _ = model._padded(pages)
    pull = rng.random((*forward.shape[:2], 3)).astype(np.float32)
    model._read(forward, "f", kept)
    slopes = model._back(forward, "f", kept, pull)
    for name in ("fx", "fh", "fc"):
        flat = model.weights[name].reshape(-1)
        for k in rng.integers(0, flat.size, 5):
            old, ends = flat[k], []
            for change in (1e-2, -1e-2):
                flat[k] = old + change
                ends.append(float((model._read(forward, "f") * pull).sum()))
            flat[k] = old
            assert abs((ends[0] - ends[1]) / 2e-2 - slopes[name].reshape(-1)[k]) < 2e-2


def test_main_text(spark):
    # Made-up pages in layouts of different style.
    texts = [f"Sentence number {k} says a little about something else." for k in range(300)]
    filler = "".join(f"<p>{t}</p>" for t in texts[:150])
    train = spark.createDataFrame([(k, "u", filler) for k in range(5)], "page_id long, url string, html string")
    labeller = page_text.train_labeller(train, n_layouts=1500)
    rng = np.random.default_rng(9)
    made = [page_text.training_page(rng, texts[150:]) for _ in range(200)]
    labels = labeller.label([page_text.block_vectors(b) for b, _ in made])
    assert np.mean(np.concatenate([a == b for a, b in zip(labels, [m[1] for m in made])])) > 0.98
    page = ("<title>t</title><div class='top-menu'><a>Home</a></div><div id=content><h1>Head</h1><p>One&nbsp;&eacute;</p><div class='comments'>"
            "<p>I disagree with all of it.</p></div></div><div class=cookieNotice>We use cookies.</div><footer>(c)</footer>")
    odd = spark.createDataFrame([(1, "u", page), (1, "u", page), (2, None, None), (3, "u", ""), (None, "u", "<nav>x</nav>")],
                                "page_id long, url string, html string")
    rows = page_text.extract_text(odd, labeller).collect()
    assert sorted((r["page_id"] or 0, r["text"], r["n_chars"]) for r in rows) == [
        (0, "", 0), (1, "Head\n\nOne é", 11), (1, "Head\n\nOne é", 11), (2, "", 0), (3, "", 0)]
    assert page_text.extract_text(odd.where("false"), labeller).count() == 0
