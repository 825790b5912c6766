"""Token ids of texts, encoding each distinct word once per Python worker.

Encoding one word at a time gives the same ids as encoding the whole text,
because both supported kinds of tokenizer split at white space first:

* byte-level vocabularies attach one space to the word after it, so a text is
  cut before each space; a text in which a space touches other white space is
  encoded whole, since such runs are split by their surroundings;
* vocabularies that drop white space are cut at any white space.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

ID = np.dtype("<u4")
LOT_CHARS = 2_000_000
PUNCTUATION = ".,;:!?"


def lots(texts: list[str]) -> Iterator[list[str]]:
    """Cut a batch after every two million characters: split into words, texts take far more memory."""
    first = size = 0
    for k, text in enumerate(texts, 1):
        size += len(text)
        if size > LOT_CHARS or k == len(texts):
            yield texts[first:k]
            first, size = k, 0


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes.

    About ``max_words`` words are remembered. When half of them are new, those
    not met since the half before are forgotten, so frequent words stay and
    words that occur once go.
    """

    def __init__(self, spec: str, drops_space: bool, max_words: int = 1_600_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(spec)
        self.drops_space = drops_space
        self.max_words = max_words
        self.known: dict[str, bytes | None] = {}
        self.older: dict[str, bytes | None] = {}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.endings: dict[str, bytes] = {}
        self.space = "" if drops_space else "\u0120"  # how byte-level vocabularies write a space
        self.lowers = bool(self.tokenizer.normalizer) and self.tokenizer.normalizer.normalize_str("A") == "a"
        self.direct = all(self._letters(w) + self._ending(".") == self._whole(f"{'' if drops_space else ' '}{w}.")
                          for w in ("a", "Words", "UNUSUALqx"))
        # Both vocabularies write each byte of a word as one character.
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [len(t.removesuffix("</w>")) for t in vocabulary]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text; an empty text has none."""
        return [ids for lot in lots(texts) for ids in self._encode_lot(lot)]

    def _encode_lot(self, texts: list[str]) -> list[bytes]:
        split = [t.split() if self.drops_space else t.split(" ") for t in texts]
        seen: set[str] = set()
        for words in split:
            seen.update(words if self.drops_space else words[1:])
        if len(self.known) > self.max_words // 2:
            self.known, self.older = {}, self.known
        new = [w for w in seen if w not in self.known]
        if self.older:
            self.known.update((w, self.older[w]) for w in new if w in self.older)
            new = [w for w in new if w not in self.older]
        self.known.update(self._learn(new, "" if self.drops_space else " "))
        get = self.known.__getitem__
        if self.drops_space:
            # Python splits at these separators, the tokenizers' white space lacks them.
            return [self._whole(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else b"".join(map(get, words))
                    for text, words in zip(texts, split)]
        heads = self._learn(list({words[0] for words in split}), "")
        out = []
        for text, words in zip(texts, split):
            parts = [heads[words[0]], *map(get, words[1:])]
            out.append(self._whole(text) if None in parts else b"".join(parts))
        return out

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID).tobytes()

    def _learn(self, words: list[str], prefix: str) -> dict[str, bytes | None]:
        """Ids by word; None for a word that cannot be encoded apart from its neighbours."""
        out: dict[str, bytes | None] = {}
        if not self.drops_space:
            loose = [w for w in words if not w or w[0].isspace() or w[-1].isspace()]
            out.update(dict.fromkeys(loose))
            words = [w for w in words if w not in out]
        if prefix or self.drops_space:
            words = self._learn_letters(words, out)
            # Words in a row are encoded faster than one by one. Their ids are told apart by length, which vocabularies
            # that drop white space also change where they normalise letters beyond ASCII.
            plain = [w for w in words if w.isascii()] if self.drops_space else words
            for at in range(0, len(plain), 1000):
                out.update(self._in_a_row(plain[at:at + 1000]))
            words = [w for w in words if w not in out]
        for at in range(0, len(words), 50_000):
            part = words[at:at + 50_000]
            done = self.tokenizer.encode([prefix + w for w in part], is_pretokenized=True,
                                         add_special_tokens=False)
            ids = np.array(done.ids, ID).tobytes()
            ends = 4 * np.searchsorted(np.array(done.word_ids, np.int64), np.arange(len(part) + 1))
            out.update(zip(part, (ids[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist()))))
        return out

    def _learn_letters(self, words: list[str], out: dict[str, bytes | None]) -> list[str]:
        """Add words of ASCII letters, alone or before punctuation, to ``out``; returns the others.

        Both kinds of tokenizer cut between letters and punctuation, so the model can encode such words directly.
        """
        if not self.direct:
            return words
        rest = []
        for word in words:
            letters = word.rstrip(PUNCTUATION)
            if not (letters.isascii() and letters.isalpha()):
                rest.append(word)
                continue
            ids = self._letters(letters) if letters == word else self.known.get(letters) or out.get(letters) or self._letters(letters)
            out[word] = ids if letters == word else ids + self._ending(word[len(letters):])
        return rest

    def _letters(self, word: str) -> bytes:
        tokens = self.tokenizer.model.tokenize(self.space + (word.lower() if self.lowers else word))
        return array("I", [t.id for t in tokens]).tobytes()

    def _ending(self, punctuation: str) -> bytes:
        if punctuation not in self.endings:
            if len(self.endings) > 10_000:
                self.endings.clear()
            self.endings[punctuation] = self._whole(punctuation)
        return self.endings[punctuation]

    def _in_a_row(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words from one text; empty if its ids do not fall apart at the ends of words."""
        text = " " + " ".join(words)
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID)
        ends = np.cumsum(self.token_bytes[ids])
        sizes = map(len, words) if text.isascii() else (len(w.encode()) for w in words)
        wanted = np.cumsum(np.fromiter(sizes, np.int64, len(words)) + (not self.drops_space))
        last = np.searchsorted(ends, wanted)
        if not len(ends) or ends[-1] != wanted[-1] or (ends[last] != wanted).any():
            return {}
        data, cuts = ids.tobytes(), [0, *(4 * (last + 1)).tolist()]
        return {w: data[a:b] for w, a, b in zip(words, cuts, cuts[1:])}


@lru_cache(maxsize=4)
def word_encoder(spec: str, drops_space: bool) -> WordEncoder:
    """The encoder of this worker for a tokenizer's JSON text; it keeps its words between tasks."""
    return WordEncoder(spec, drops_space)
