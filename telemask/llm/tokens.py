"""Token ids of whole texts, with each distinct word encoded once per task.

The tokenizer is a file of the `tokenizers` library. If its rules cut a text
into words that are then encoded one by one, most texts are cut here and only
new words go to the library; all other texts go there whole. Both ways give
the library's ids.
"""

from __future__ import annotations

import functools
import itertools
import json

import numpy as np
from tokenizers import Tokenizer

from telemask.llm.text import prefix_hashes, slice_hashes

#: The rules under which words can be encoded apart: composed, lower-cased text, cut at this pattern.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
#: Byte classes of lower-case Latin-1 text under that pattern: runs of letters or of other signs, single numbers, space.
SPACE, LETTER, OTHER, NUMBER = range(4)
CLASSES = np.full(256, OTHER, np.uint8)
CLASSES[[*range(9, 14), 32, 0x85, 0xA0]] = SPACE
CLASSES[[*range(ord("a"), ord("z") + 1), 0xAA, 0xB5, 0xBA, *range(0xDF, 0xF7), *range(0xF8, 0x100)]] = LETTER
CLASSES[[*range(ord("0"), ord("9") + 1), 0xB2, 0xB3, 0xB9, 0xBC, 0xBD, 0xBE]] = NUMBER
#: Distinct words remembered by a process, to bound its memory.
MOST_WORDS = 800_000


class WordTable:
    """A hash table from 64-bit word hashes to numbers, looked up for many words at once.
    It grows before it is half full."""

    def __init__(self, size: int = 1 << 21):
        self.count = 0
        self.resize(size)

    def resize(self, size: int) -> None:
        self.keys, self.values, self.mask = np.zeros(size, np.uint64), np.zeros(size, np.int32), np.uint64(size - 1)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The words' numbers, -1 for unknown ones."""
        out, left, at = np.full(len(hashes), -1, np.int32), np.arange(len(hashes)), hashes & self.mask
        while len(left):
            keys = self.keys[at]
            hit = keys == hashes[left]
            out[left[hit]] = self.values[at[hit]]
            go = ~hit & (keys != 0)
            left, at = left[go], (at[go] + np.uint64(1)) & self.mask
        return out

    def add(self, hashes: np.ndarray) -> None:
        """Number new, distinct words on from the last."""
        numbers = np.arange(self.count, self.count + len(hashes), dtype=np.int32)
        self.count += len(hashes)
        if 2 * self.count > len(self.keys):
            old = self.keys != 0
            hashes, numbers = np.concatenate([self.keys[old], hashes]), np.concatenate([self.values[old], numbers])
            self.resize(1 << (4 * self.count).bit_length())
        at = hashes & self.mask
        while len(hashes):
            free = np.flatnonzero(self.keys[at] == 0)
            first = free[np.unique(at[free], return_index=True)[1]]
            self.keys[at[first]], self.values[at[first]] = hashes[first], numbers[first]
            rest = np.ones(len(hashes), bool)
            rest[first] = False
            hashes, numbers, at = hashes[rest], numbers[rest], (at[rest] + np.uint64(1)) & self.mask


class Encoder:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        self.library = Tokenizer.from_file(path)
        steps = (rules.get("normalizer") or {}).get("normalizers") or []
        cuts = (rules.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        self.by_word = ([s["type"] for s in steps] == NORMALIZERS and cuts[0].get("pattern") == {"Regex": SPLIT}
                        and not rules.get("post_processor"))
        # A contraction is cut by its own rule, and a special token is one id: such texts go to the library.
        self.whole = ["'", *(t["content"] for t in rules.get("added_tokens", []))]
        self.forget()

    def forget(self) -> None:
        self.known = WordTable()
        self.ids, self.first = np.zeros(1 << 16, np.uint32), np.zeros(1 << 16, np.int64)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = []
        for i in range(0, len(words), 1000):  # the library's results are large until reduced to ids
            found += [x.ids for x in self.library.encode_batch_fast(words[i : i + 1000], add_special_tokens=False)]
        n, start = self.known.count, self.first[self.known.count]
        ends = start + np.cumsum([len(x) for x in found])
        if n + len(found) >= len(self.first):
            self.first = np.concatenate([self.first, np.zeros(n + len(found), np.int64)])
        if ends[-1] >= len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(ends[-1], np.uint32)])
        self.first[n + 1 : n + 1 + len(found)] = ends
        self.ids[start : ends[-1]] = np.fromiter(itertools.chain.from_iterable(found), np.uint32, ends[-1] - start)
        self.known.add(hashes)

    def plain(self, text: str) -> bytes | None:
        """The text in lower-case Latin-1 if its words can be encoded apart."""
        if not self.by_word or any(s in text for s in self.whole):
            return None
        try:
            return text.lower().encode("latin-1")
        except UnicodeEncodeError:
            return None

    def numbered_words(self, plain: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all texts' words, and each text's first word (and the count of all).
        New words are encoded first, all in one batch."""
        if self.known.count > MOST_WORDS:
            self.forget()
        data = b"\n".join(text or b"" for text in plain) + b"\n"
        signs = np.frombuffer(data, np.uint8)
        kinds = CLASSES[signs]
        cut = np.concatenate([[True], (kinds[1:] != kinds[:-1]) | (kinds[1:] == NUMBER)])
        edges = np.append(np.flatnonzero(cut), len(data))
        filled = kinds[edges[:-1]] != SPACE
        first, last = edges[:-1][filled], edges[1:][filled]
        hashes = slice_hashes(prefix_hashes(signs), first, last)
        words = self.known.find(hashes)
        missing = np.flatnonzero(words < 0)
        if len(missing):
            new, where = np.unique(hashes[missing], return_index=True)
            self.learn(new, [data[first[i] : last[i]].decode("latin-1") for i in missing[where]])
            words[missing] = self.known.find(hashes[missing])
        return words, np.searchsorted(first, np.cumsum([0, *(len(text or b"") + 1 for text in plain)]))

    def lengths(self, texts: list[str | None]) -> np.ndarray:
        """How many ids each text has."""
        plain = [self.plain(text) if text else b"" for text in texts]
        words, rows = self.numbered_words(plain)
        counts = np.diff(np.concatenate([[0], np.cumsum(self.first[words + 1] - self.first[words])])[rows])
        whole = [i for i, text in enumerate(plain) if text is None]
        counts[whole] = [len(x) for x in self.library.encode_batch_fast([texts[i] for i in whole], add_special_tokens=False)]
        return counts

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and how many each has."""
        plain = [self.plain(text) if text else b"" for text in texts]
        whole = {i: np.array(self.library.encode(texts[i], add_special_tokens=False).ids, np.uint32)
                 for i, text in enumerate(plain) if text is None}
        words, rows = self.numbered_words(plain)
        size = self.first[words + 1] - self.first[words]
        before = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.arange(before[-1]) + np.repeat(self.first[words] - before[:-1], size)]
        counts = np.diff(before[rows])
        if whole:
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for i, own in whole.items():
                parts[i], counts[i] = own, len(own)
            ids = np.concatenate(parts)
        return ids, counts


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file."""
    return Encoder(path)
