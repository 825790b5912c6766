"""The main text of web pages, by a recurrent network that reads a page's blocks in order.

A page becomes a sequence of text blocks, each with its path of tags, classes
and ids. A bidirectional LSTM reads hashed vectors of paths and words and
labels every block with the whole page in view. It is trained here, on page
layouts composed from the usual names for articles and for what surrounds them,
filled with texts of real pages.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATH_SIZE, WORD_SIZE = 192, 32
INPUTS = PATH_SIZE + WORD_SIZE + 2
# Where markup starts: a comment, a tag or an instruction. Any other "<" is text.
START = re.compile(r"<(?:(?P<comment>!--)|(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)|[!?/])")
# The rest of a tag. Quotes count only right after "="; the possessive forms never go back.
ATTRIBUTES = re.compile(r"""(?>[^>=]++|=\s*+(?>"[^"]*"|'[^']*')?)*+>""")
COMMENT_END = re.compile(r"(?<=<!--)-?>|--!?>")
# Elements whose content is no text of the page.
SKIPPED = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in "script style title noscript template textarea svg".split()}
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
BLOCKS = frozenset("""address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre section select
summary table tbody td tfoot th thead tr ul""".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# An opening tag of these ends an open one of the same group.
ENDS_OPEN = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"),
             "th": ("td", "th"), "option": ("option",)}

# Page parts for training: tag with class or id names. The first word is the tag.
MAIN_PARTS = ["article", "main", "div content", "div post body", "div entry content", "div story", "section article body",
              "div text", "td content", "div main", "article post"]
OTHER_PARTS = ["nav", "header", "footer", "aside", "form", "div ad", "div ads", "div advert", "div banner", "div promo",
               "div sponsored", "div sidebar", "aside sidebar", "div menu", "ul menu", "div nav", "div navigation",
               "div header", "div footer", "div cookie notice", "div notice", "div consent", "div newsletter", "div popup",
               "div comments", "section comments", "div comment", "ol comment list", "div related", "div share",
               "div social", "div breadcrumbs", "div copyright", "div login form", "div widget", "dialog", "select"]
WRAPPERS = ["div", "div container", "div wrapper", "div page", "section", "div row", "div inner"]


def page_blocks(page: str) -> list[tuple[tuple[str, ...], str]]:
    """(path, text) of each block with text, in page order.

    The path has the tags, classes and ids around the block. Character
    references are decoded; white space inside a block becomes one space.
    Unclosed and stray tags are tolerated.
    """
    stack: list[tuple[str, tuple[str, ...]]] = []
    blocks, pending, at = [], [], 0

    def finish() -> None:
        text = " ".join(html.unescape("".join(pending)).split())
        pending.clear()
        if text:
            blocks.append((tuple(name for _, names in stack for name in names), text))

    quotes = True
    while mark := START.search(page, at):
        pending.append(page[at:mark.start()])
        if mark["comment"]:
            end = COMMENT_END.search(page, mark.end())
            at = end.end() if end else len(page)
            continue
        rest = ATTRIBUTES.match(page, mark.end()) if quotes else None
        if rest:
            at = rest.end()
        else:
            # Every later ">" is inside quotes, which cannot be meant: from here on, quotes do not count.
            quotes, at = False, page.find(">", mark.end()) + 1
            if not at:
                pending.append(page[mark.start():])
                at = len(page)
                break
        if not mark["tag"]:
            continue
        tag, attributes = mark["tag"].lower(), page[mark.end():at - 1]
        if tag in SKIPPED:
            if not mark["end"] and not (tag == "svg" and attributes.endswith("/")):
                end = SKIPPED[tag].search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag in BLOCKS:
            finish()
        elif tag == "br":
            pending.append(" ")
        if mark["end"]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
        elif tag not in EMPTY:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] in ENDS_OPEN.get(tag, ()):
                    del stack[k:]
                    break
                if stack[k][0] in BLOCKS:
                    break
            if tag in BLOCKS:
                values = " ".join("".join(v) for v in NAMES.findall(attributes))
                stack.append((tag, (tag, *(n.lower() for n in NAME_PARTS.findall(values)))))
    pending.append(page[at:])
    finish()
    return blocks


def block_vectors(blocks: list[tuple[tuple[str, ...], str]]) -> np.ndarray:
    """Hashed tag-path and word vectors of blocks, with their length and share of stops."""
    out = np.zeros((len(blocks), INPUTS), np.float32)
    for row, (path, text) in zip(out, blocks):
        row[[_slot(name) for name in path]] = 1
        words = text.encode("utf-8", "surrogatepass").split(b" ")
        slots = np.fromiter(map(crc32, words), np.int64, len(words)) % WORD_SIZE
        row[PATH_SIZE:-2] = np.bincount(slots, minlength=WORD_SIZE) * (0.3 / len(words) ** 0.5)
        row[-2:] = min(len(words), 100) / 100, text.count(".") / len(words)
    return out


_SLOTS: dict[str, int] = {}


def _slot(name: str) -> int:
    """The vector place of a path name; names of training layouts get one of their own, others share by hash."""
    if not _SLOTS:
        known = dict.fromkeys(w for part in MAIN_PARTS + OTHER_PARTS + WRAPPERS for w in part.split())
        _SLOTS.update({w: k for k, w in enumerate([*known, "body", "html", "p", "h1", "h2", "h3", "li", "ul"])})
    return _SLOTS[name] if name in _SLOTS else 128 + crc32(name.encode("utf-8", "surrogatepass")) % (PATH_SIZE - 128)


@dataclass
class BlockLabeller:
    """Two LSTMs, one for each reading direction, and an output layer over both."""

    hidden: int = 16
    seed: int = 3
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self):
        rng = np.random.default_rng(self.seed)
        h = self.hidden
        for way in "fb":
            self.weights[f"{way}x"] = rng.normal(0, 0.1, (INPUTS, 4 * h)).astype(np.float32)
            self.weights[f"{way}h"] = rng.normal(0, 0.1, (h, 4 * h)).astype(np.float32)
            self.weights[f"{way}c"] = np.repeat(np.float32([0, 1, 0, 0]), h)  # remembers at first
        self.weights["o"] = rng.normal(0, 0.1, (2 * h + 1, 1)).astype(np.float32)

    def _read(self, x: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """States after each step of ``x`` (steps, pages, inputs)."""
        w, h = self.weights, self.hidden
        driven = x @ w[f"{way}x"] + w[f"{way}c"]
        state = cell = np.zeros((x.shape[1], h), np.float32)
        states = np.zeros((*x.shape[:2], h), np.float32)
        for t in range(len(x)):
            gates = driven[t] + state @ w[f"{way}h"]
            gates[:, :3 * h] = 1 / (1 + np.exp(-gates[:, :3 * h]))
            gates[:, 3 * h:] = np.tanh(gates[:, 3 * h:])
            i, f, o, g = np.split(gates, 4, 1)
            before, cell = cell, f * cell + i * g
            if keep is not None:
                keep.append((state, before, cell, gates))
            state = states[t] = o * np.tanh(cell)
        return states

    def _back(self, x: np.ndarray, way: str, keep: list, d_states: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of one direction's weights."""
        w, h = self.weights, self.hidden
        d_driven = np.zeros((*x.shape[:2], 4 * h), np.float32)
        d_h, d_state, d_cell = np.zeros_like(w[f"{way}h"]), 0, 0
        for t in range(len(x) - 1, -1, -1):
            state, before, cell, gates = keep[t]
            i, f, o, g = np.split(gates, 4, 1)
            out = np.tanh(cell)
            d_out = d_states[t] + d_state
            d_cell = d_cell + d_out * o * (1 - out ** 2)
            d = np.concatenate([d_cell * g * i * (1 - i), d_cell * before * f * (1 - f), d_out * out * o * (1 - o),
                                d_cell * i * (1 - g ** 2)], 1)
            d_driven[t] = d
            d_h += state.T @ d
            d_state, d_cell = d @ w[f"{way}h"].T, d_cell * f
        flat = d_driven.reshape(-1, 4 * h)
        return {f"{way}x": x.reshape(-1, INPUTS).T @ flat, f"{way}h": d_h, f"{way}c": flat.sum(0)}

    def _padded(self, pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Steps of all pages, forwards and reversed, and the reversal of each page."""
        steps = max(map(len, pages))
        forward = np.zeros((steps, len(pages), INPUTS), np.float32)
        turn = np.tile(np.arange(steps)[:, None], (1, len(pages)))
        for n, page in enumerate(pages):
            forward[:len(page), n] = page
            turn[:len(page), n] = np.arange(len(page))[::-1]
        return forward, np.take_along_axis(forward, turn[:, :, None], 0), turn

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, which of its blocks belong to the main text."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((n for n in range(len(pages)) if len(pages[n])), key=lambda n: len(pages[n]))
        at = 0
        while at < len(order):
            # Pages of like length go together; long ones in smaller lots.
            lot = order[at:at + max(1, min(256, 20_000 // len(pages[order[at]])))]
            at += len(lot)
            forward, backward, turn = self._padded([pages[n] for n in lot])
            states = np.concatenate([self._read(forward, "f"),
                                     np.take_along_axis(self._read(backward, "b"), turn[:, :, None], 0)], 2)
            score = states @ self.weights["o"][:-1, 0] + self.weights["o"][-1, 0]
            for k, n in enumerate(lot):
                out[n] = score[:len(pages[n]), k] > 0
        return out

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 4, rate: float = 0.01) -> None:
        """Minimise the logistic loss of all blocks with Adam, in lots of 64 pages."""
        rng = np.random.default_rng(self.seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(pages))
            for at in range(0, len(order), 64):
                lot = order[at:at + 64]
                forward, backward, turn = self._padded([pages[n] for n in lot])
                real = np.zeros(forward.shape[:2], np.float32)
                wanted = np.zeros_like(real)
                for k, n in enumerate(lot):
                    real[:len(pages[n]), k] = 1
                    wanted[:len(pages[n]), k] = labels[n]
                kept: tuple[list, list] = ([], [])
                turned = turn[:, :, None]
                states = np.concatenate([self._read(forward, "f", kept[0]),
                                         np.take_along_axis(self._read(backward, "b", kept[1]), turned, 0)], 2)
                score = states @ self.weights["o"][:-1, 0] + self.weights["o"][-1, 0]
                d = ((1 / (1 + np.exp(-score)) - wanted) * real / real.sum()).astype(np.float32)
                d_states = d[:, :, None] * self.weights["o"][:-1, 0]
                h = self.hidden
                slopes = {"o": np.concatenate([np.einsum("tnh,tn->h", states, d), [d.sum()]])[:, None],
                          **self._back(forward, "f", kept[0], d_states[:, :, :h]),
                          **self._back(backward, "b", kept[1], np.take_along_axis(d_states[:, :, h:], turned, 0))}
                step += 1
                for k, slope in slopes.items():
                    mean[k] += 0.1 * (slope - mean[k])
                    square[k] += 0.001 * (slope ** 2 - square[k])
                    self.weights[k] -= (rate * (mean[k] / (1 - 0.9 ** step))
                                        / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)


def training_page(rng: np.random.Generator, texts: list[str]) -> tuple[list[tuple[tuple[str, ...], str]], list[bool]]:
    """Blocks and labels of one composed page: an article among other parts, some of them inside it."""
    pick = lambda options: options[rng.integers(len(options))]
    blocks, labels = [], []

    def part(around: tuple[str, ...], main: bool, most: int) -> None:
        for _ in range(rng.integers(1, most)):
            text = pick(texts)
            if not main and rng.random() < 0.6:
                text = " ".join(text.split()[:rng.integers(1, 6)])
            tag = pick(["p", "p", "p", "h1", "h2", "li", "blockquote", "pre", "td"] if main
                       else ["p", "li", "div", "", "", "h3", "span"])
            blocks.append((around + ((tag,) if tag in BLOCKS else ()), text))
            labels.append(main)

    around = ("html", "body") if rng.random() < 0.9 else ()
    for _ in range(rng.integers(0, 3)):
        around += tuple(pick(WRAPPERS).split())
    for _ in range(rng.integers(0, 4)):
        part(around + tuple(pick(OTHER_PARTS).split()), False, 8)
    inside = around + tuple(pick(MAIN_PARTS).split())
    for _ in range(rng.integers(1, 4)):
        part(inside, True, 8)
        if rng.random() < 0.3:
            part(inside + tuple(pick(OTHER_PARTS).split()), False, 4)
    for _ in range(rng.integers(0, 4)):
        part(around + tuple(pick(OTHER_PARTS).split()), False, 6)
    return blocks, labels


def train_labeller(pages: DataFrame, max_pages: int = 200, max_blocks: int = 50, max_chars: int = 2000,
                   n_layouts: int = 2500, seed: int = 3) -> BlockLabeller:
    """Train on ``n_layouts`` composed pages, filled with texts of real ones.

    The texts are at most ``max_blocks`` blocks of up to ``max_chars`` characters,
    from anywhere in each of ``max_pages`` pages; both choices go by hash.
    """
    chosen = pages.where("html IS NOT NULL AND page_id IS NOT NULL").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(max_pages)

    def sample(batches):
        for batch in batches:
            for page in batch.column("html"):
                texts = {t for _, t in page_blocks(page.as_py()) if len(t) <= max_chars}
                yield pa.RecordBatch.from_arrays([pa.array(sorted(texts, key=lambda t: (crc32(t.encode()), t))[:max_blocks], pa.string())], ["text"])

    found = pages.join(F.broadcast(chosen), "page_id", "left_semi").select("html").where("html IS NOT NULL").mapInArrow(sample, "text string")
    texts = sorted({row["text"] for row in found.collect()}) or ["text"]
    rng = np.random.default_rng(seed)
    made = [training_page(rng, texts) for _ in range(n_layouts)]
    labeller = BlockLabeller(seed=seed)
    labeller.fit([block_vectors(blocks) for blocks, _ in made], [np.array(labels) for _, labels in made])
    return labeller


def extract_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """``page_id, url, text, n_chars``: the blocks of each whole page labelled as main text, two line breaks between.

    NULL or empty html, and pages without main text, give an empty text;
    repeated rows are extracted as often as they occur.
    """
    def extract(batches):
        for batch in batches:
            found = [page_blocks(h or "") for h in batch.column("html").to_pylist()]
            chosen = labeller.label([block_vectors(blocks) for blocks in found])
            texts = ["\n\n".join(text for (_, text), main in zip(blocks, keep) if main)
                     for blocks, keep in zip(found, chosen)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))
