"""Byte-pair encoding with a published vocabulary, and decoding.

Reads a tokenizer file whose words end in ``</w>`` (lower-cased, white space
dropped). The words of a batch that were not met before are merged together
through an index from each mergeable pair to all its positions among them.
The pair with the lowest rank is merged at all its positions; the pairs this
makes join the lists of their own ranks. Ranks only grow on the way, so each
word's merges come in the order the vocabulary asks for.

No token spans a blank, so texts are looked up blank by blank and only new
stretches are split into words. What is a letter and what its lower case is depends
on the Unicode version, so stretches beyond ASCII are put in lower case and split
with the functions of the ``tokenizers`` package.

Missing and empty texts have no tokens and decode to the empty text.
"""

from __future__ import annotations

import heapq
import json
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from tickframe.llm.tokens import distinct

KNOWN = 200_000                  # encoded stretches between blanks kept from batch to batch
WORDS = r"\p{L}++|\p{N}|'(?:s|t|re|ve|m|ll|d)|[^\s\p{L}\p{N}]++"

LIBRARY_WORDS = WORDS.replace("++", "+")             # its engine reads '++' in another way


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def _alternate(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of positions in order, those left when each one kept rules out its successor."""
    kept, taken = [], -1
    for i, j in zip(at.tolist(), after[at].tolist()):
        if i != taken:
            kept.append(i)
            taken = j
    return np.array(kept, at.dtype)


class Codec:
    """Encodes and decodes texts with one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        letters = _byte_letters()
        self.inner = np.array([vocab[c] for c in letters])
        self.final = np.array([vocab[c + "</w>"] for c in letters])
        self.merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        pairs = np.array([a << 32 | b for a, b, _ in self.merges])
        self.pair_ranks = np.argsort(pairs)
        self.pairs = pairs[self.pair_ranks]
        made: dict[int, int] = {}
        for r, (a, b, new) in enumerate(self.merges):
            if new in made or max(made.get(a, -1), made.get(b, -1)) >= r:
                raise ValueError(f"{path}: merge {r} comes before its parts or repeats a token")
            made[new] = r
        self.words = regex.compile(WORDS)
        self.plain = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.cut = pre_tokenizers.Split(Regex(LIBRARY_WORDS), "removed", invert=True)
        self.marks = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))))
        self.known: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or -1 for pairs that never merge."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.pair_ranks[at], -1)

    def _merge(self, words: list[str]) -> dict[str, bytes]:
        """The ids of distinct words."""
        if not words:
            return {}
        text = [w.encode() for w in words]
        data = np.frombuffer(b"".join(text), np.uint8)
        ends = np.cumsum([len(t) for t in text])
        piece = self.inner[data]                     # -1 once merged into the piece before
        piece[ends - 1] = self.final[data[ends - 1]]
        after, before = np.arange(1, len(data) + 1), np.arange(-1, len(data) - 1)
        after[ends - 1] = before[ends[:-1]] = -1     # -1: the word's end or start

        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(at: np.ndarray) -> None:
            """Add the pairs that begin at these positions to the lists of their ranks."""
            rank = self._ranks(piece[at], piece[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            if not len(at):
                return
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = [0, *(np.flatnonzero(rank[1:] != rank[:-1]) + 1).tolist(), len(at)]
            for a, b, r in zip(cuts, cuts[1:], rank[cuts[:-1]].tolist()):
                if r not in places:
                    places[r] = []
                    heapq.heappush(active, r)
                places[r].append(at[a:b])

        index(np.flatnonzero(after >= 0))
        while active:
            r = heapq.heappop(active)
            left, right, new = self.merges[r]
            found = places.pop(r)
            i = found[0] if len(found) == 1 else distinct(np.concatenate(found))
            i = i[piece[i] == left]
            i = i[after[i] >= 0]
            i = i[piece[after[i]] == right]
            if left == right:                        # of a run of equal pieces, every other begins a pair
                i = _alternate(np.sort(i), after)
            if not len(i):
                continue
            j = after[i]
            k = after[j]
            piece[i], piece[j] = new, -1
            after[i], after[j] = k, -1
            more = k >= 0
            before[k[more]] = i[more]
            p = before[i]
            index(distinct(np.concatenate([p[p >= 0], i[more]])))
        left = piece >= 0
        ids = piece[left].astype("<u4").tobytes()
        cuts = [0, *(4 * np.cumsum(left)[ends - 1]).tolist()]
        return dict(zip(words, [ids[a:b] for a, b in zip(cuts, cuts[1:])]))

    def _split(self, text: str) -> list[str]:
        if text.isascii():
            return self.words.findall(text.lower())
        return [word for word, _ in self.cut.pre_tokenize_str(self.plain.normalize_str(text))]

    def _learn(self, chunks: list[str]) -> None:
        """Encode stretches of text without blanks into ``known``."""
        parts = []
        for chunk in chunks:
            found, at = [], 0
            if "<" in chunk and self.special:
                for mark in self.marks.finditer(chunk):
                    found += [*self._split(chunk[at:mark.start()]), self.special[mark[0]]]
                    at = mark.end()
            parts.append(found + self._split(chunk[at:]))
        ids = self._merge(list({w for found in parts for w in found if isinstance(w, str)}))
        for chunk, found in zip(chunks, parts):
            self.known[chunk] = b"".join(
                [ids[w] if isinstance(w, str) else w.to_bytes(4, "little") for w in found])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = [(text or "").split(" ") for text in texts]
        if len(self.known) > KNOWN:
            self.known = {}
        known = self.known
        self._learn(list({c for chunks in split for c in chunks if c not in known}))
        return [b"".join([known[c] for c in chunks]) for chunks in split]

    def decode(self, ids: bytes) -> str:
        """The tokens joined by blanks, which is how a vocabulary without a decoder reads."""
        return " ".join(map(self.token.__getitem__, array("I", ids)))


@lru_cache(maxsize=2)
def _codec(path: str) -> Codec:
    return Codec(path)


BATCH = 1024                     # texts encoded together


def encoded(text: Column, vocabulary: str) -> Column:
    """A struct of ``ids`` (little-endian 32-bit integers) and the ``decoded`` text.

    ``vocabulary`` is a path that every executor can open.
    """

    @F.arrow_udf("struct<ids: binary, decoded: string>")
    def code(texts: pa.Array) -> pa.Array:
        codec, parts = _codec(vocabulary), []
        for at in range(0, len(texts) or 1, BATCH):
            ids = codec.encode(texts[at:at + BATCH].to_pylist())
            parts.append(pa.StructArray.from_arrays(
                [pa.array(ids, pa.binary()), pa.array([codec.decode(i) for i in ids], pa.string())],
                ["ids", "decoded"]))
        return pa.concat_arrays(parts)

    return code(text)
