"""Byte-pair encoding of whole texts, merged for many distinct words at once.

A tokenizer file of the ``tokenizers`` library gives vocabulary and merges.
Texts are cut where the tokenizer's own split rules can never join two sides,
each distinct piece is encoded once, and texts are put together from the pieces.
Ids equal those of the library, special tokens inside a text included.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Callable, Iterable
from functools import cached_property

import numpy as np
import regex

#: Unicode white space; ``\\s`` of Python also takes the separators U+001C to U+001F.
WS = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CONTRACTION = "'s|'t|'re|'ve|'m|'ll|'d"
NONE = np.int64(-1)
#: Bytes from which a word is merged on its own, and characters from which a piece isn't remembered.
LONG = 200


class PairMap:
    """Integer pairs to integers, looked up for whole arrays (open addressing, plain arrays)."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values
        self.shift = np.uint64(64 - (len(keys).bit_length() - 1))

    @staticmethod
    def key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a.astype(np.int64) << np.int64(32)) | b

    def slots(self, key: np.ndarray) -> np.ndarray:
        mixed = key.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        return ((mixed * np.uint64(0xBF58476D1CE4E5B9)) >> self.shift).astype(np.int64)

    @classmethod
    def build(cls, a: np.ndarray, b: np.ndarray, values: np.ndarray) -> PairMap:
        size = 1 << max(4, (2 * len(a)).bit_length())
        out = cls(np.full(size, NONE), np.full(size, NONE))
        key = cls.key(a, b)
        slot, left = out.slots(key), np.arange(len(key))
        while len(left):
            at = slot[left] & (size - 1)
            free = np.flatnonzero(out.keys[at] == NONE)
            _, first = np.unique(at[free], return_index=True)
            won = free[first]
            out.keys[at[won]], out.values[at[won]] = key[left[won]], values[left[won]]
            left = np.delete(left, won)
            slot[left] += 1
        return out

    def get(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = self.key(a, b)
        slot = self.slots(key)
        found = self.keys[slot]
        out = np.where(found == key, self.values[slot], NONE)
        left = np.flatnonzero((found != key) & (found != NONE))
        while len(left):
            slot[left] = (slot[left] + 1) & (len(self.keys) - 1)
            found = self.keys[slot[left]]
            hit = found == key[left]
            out[left[hit]] = self.values[slot[left[hit]]]
            left = left[~hit & (found != NONE)]
        return out


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies use for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain}
    return letters | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(plain))}


class Merges:
    """Vocabulary and merge ranks of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [tuple(m.split(" ", 1)) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        left, right = (np.array([vocab[p[k]] for p in pairs], np.int64) for k in (0, 1))
        self.made = np.array([vocab[a.removesuffix(suffix) + b if suffix else a + b] for a, b in pairs], np.int64)
        self.ranks = PairMap.build(left, right, np.arange(len(pairs)))
        letters = byte_letters()
        self.first, self.last = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.first[b], self.last[b] = vocab[letter], vocab[letter + suffix]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.byte_level = spec["pre_tokenizer"]["type"] == "ByteLevel"
        self.token_bytes = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(letters[c] for c in token if c in letters)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Ids (little-endian, 32 bits) of each non-empty word."""
        out = [self.merge_long(w) if len(w) > LONG else b"" for w in words]
        short = [k for k, w in enumerate(words) if len(w) <= LONG]
        for k, ids in zip(short, self.merge_short([words[k] for k in short]), strict=True):
            out[k] = ids
        return out

    def merge_long(self, word: bytes) -> bytes:
        """Ids of one word, its mergeable pairs kept in a queue, so time grows little faster than its length."""
        data = np.frombuffer(word, np.uint8)
        ids = self.first[data]
        ids[-1] = self.last[data[-1]]
        rank = self.ranks.get(ids[:-1], ids[1:])
        at = np.flatnonzero(rank >= 0)
        # Rank and place in one number: the lowest rank comes first, and the leftmost among equals.
        queue = ((rank[at] << np.int64(32)) | at).tolist()
        heapq.heapify(queue)
        size, ids, pairs, made = len(ids), ids.tolist(), self.pair_ranks, self.made
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        while queue:
            top = heapq.heappop(queue)
            k, r = top & 0xFFFFFFFF, top >> 32
            n = after[k]
            if n >= size or ids[k] < 0 or pairs.get(ids[k] << 32 | ids[n]) != r:
                continue  # one of the two has merged since
            ids[k], ids[n] = int(made[r]), -1
            after[k] = m = after[n]
            if m < size:
                before[m] = k
                if (new := pairs.get(ids[k] << 32 | ids[m])) is not None:
                    heapq.heappush(queue, new << 32 | k)
            if (b := before[k]) >= 0 and (new := pairs.get(ids[b] << 32 | ids[k])) is not None:
                heapq.heappush(queue, new << 32 | b)
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    @cached_property
    def pair_ranks(self) -> dict[int, int]:
        held = self.ranks.keys != NONE
        return dict(zip(self.ranks.keys[held].tolist(), self.ranks.values[held].tolist(), strict=True))

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, merging the lowest-ranked pair of every word in each pass."""
        if not words:
            return []
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(lengths)
        ids = self.first[data]
        ids[ends - 1] = self.last[data[ends - 1]]
        owner = np.repeat(np.arange(len(words)), lengths)
        far = np.int64(1) << np.int64(40)

        def ranked(at: np.ndarray) -> np.ndarray:
            """Rank of the pair that starts at each position; far when it can't merge."""
            after = np.minimum(at + 1, len(ids) - 1)
            found = self.ranks.get(ids[at], ids[after])
            found[(found < 0) | (owner[at] != owner[after]) | (after == at)] = far
            return found

        done_owner, done_ids = [], []
        rank = ranked(np.arange(len(ids)))
        while len(ids):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(starts, append=len(ids))
            best = np.minimum.reduceat(rank, starts)
            over = best == far
            if over.any():
                rest = np.repeat(~over, sizes)
                done_owner.append(owner[~rest])
                done_ids.append(ids[~rest])
                ids, owner, rank = ids[rest], owner[rest], rank[rest]
                best, sizes = best[~over], sizes[~over]
                if not len(ids):
                    break
            at = np.flatnonzero(rank == np.repeat(best, sizes))
            at = at[np.diff(owner[at], prepend=-1) != 0]
            ids[at] = self.made[rank[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            moved = at - np.arange(len(at))
            ids, owner, rank = ids[keep], owner[keep], rank[keep]
            changed = np.concatenate([moved, np.maximum(moved - 1, 0)])
            rank[changed] = ranked(changed)
        owner, ids = np.concatenate(done_owner), np.concatenate(done_ids)
        flat = ids[np.argsort(owner, kind="stable")].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(owner, minlength=len(words)))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends, strict=False)]


class Encoder:
    """Encodes texts from their distinct pieces, whose ids it remembers up to a bound."""

    #: Pieces remembered at once, all of them short; past it only those of the latest texts stay.
    REMEMBERED = 1_000_000

    def __init__(self, merges: Merges, lexicon: Callable[[list[bytes]], list[bytes | None]] | None = None):
        self.merges, self.lexicon, self.known = merges, lexicon, {}
        #: Marks that end many words and always split off.
        self.marks = {m: merges.encode([m.encode()])[0] for m in ".,;:!?"}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, merges.special)) + ")") if merges.special else None
        if merges.byte_level:
            self.split = regex.compile(rf"{CONTRACTION}| ?\p{{L}}+| ?\p{{N}}+| ?[^{WS}\p{{L}}\p{{N}}]+|[{WS}]+(?![^{WS}])|[{WS}]+").findall
            self.odd = regex.compile(rf"[{WS}] (?:[{WS}]|\Z)").search
            self.parts = regex.compile(rf" ?[^{WS}]+|[{WS}]+(?![^{WS}])|[{WS}]").findall
        else:
            self.split = regex.compile(rf"{CONTRACTION}|\p{{L}}+|\p{{N}}|[^{WS}\p{{L}}\p{{N}}]+").findall
            self.odd = regex.compile(r"[\x1c-\x1f]").search
            self.parts = regex.compile(rf"[^{WS}]+").findall

    def pieces(self, text: str) -> list:
        """Pieces that encode independently; a plain string stands for itself after a space."""
        if self.merges.byte_level:
            if self.specials and self.specials.search(text):
                return [(p,) for s in self.specials.split(text) for p in ([s] if s in self.merges.special else self.parts(s))]
            if self.odd(text):
                return [(p,) for p in self.parts(text)]
            first, *rest = text.split(" ")
            return [(first,), *rest]
        return self.parts(text) if self.odd(text) else text.split()

    def plain(self, pieces: list[str]) -> list[bytes] | None:
        """The word of each all-letter piece; None when normalising makes more than letters."""
        text = "\n".join(pieces)
        if self.merges.byte_level:
            return (" " + text.replace("\n", "\n ")).encode().split(b"\n")
        text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
        return text.encode().split(b"\n") if text.replace("\n", "a").isalpha() else None

    def words(self, piece) -> list[bytes | int]:
        """What the split rules make of a piece: words to merge, or ids of special tokens."""
        if self.merges.byte_level:
            text = piece[0] if isinstance(piece, tuple) else " " + piece
            return [self.merges.special[text]] if text in self.merges.special else [w.encode() for w in self.split(text)]
        if self.specials and "<" in piece and self.specials.search(piece):
            return [w for s in self.specials.split(piece) if s for w in ([self.merges.special[s]] if s in self.merges.special else self.words(s))]
        text = piece if piece.isascii() else unicodedata.normalize("NFC", piece).replace("\u03a3", "\u03c3")
        return [w.encode() for w in self.split(text.lower())]

    def ids(self, words: list[bytes]) -> list[bytes]:
        found = self.lexicon(words) if self.lexicon else [None] * len(words)
        missing = [k for k, x in enumerate(found) if x is None]
        for k, x in zip(missing, self.merges.encode([words[k] for k in missing]), strict=True):
            found[k] = x
        return found

    def learn(self, pieces: set) -> None:
        new = pieces.difference(self.known)
        if len(self.known) + len(new) > self.REMEMBERED:
            self.known = {p: self.known[p] for p in pieces if p in self.known}
        plain = [p for p in new if isinstance(p, str)]
        letters = {p for p in plain if p.isalpha()}
        marked = [p for p in plain if p[-1:] in self.marks and p[:-1].isalpha()]
        letters.update(w for p in marked if (w := p[:-1]) not in self.known)
        if letters and (words := self.plain(order := list(letters))):
            self.known.update(zip(order, self.ids(words), strict=True))
            self.known.update([(p, self.known[p[:-1]] + self.marks[p[-1]]) for p in marked])
            new = new.difference(letters, marked)
        made = {p: self.words(p) for p in new}
        words = list({w for ws in made.values() for w in ws if isinstance(w, bytes)})
        place = dict(zip(words, self.ids(words), strict=True))
        for p, ws in made.items():
            self.known[p] = b"".join([place[w] if isinstance(w, bytes) else np.uint32(w).tobytes() for w in ws])

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        made = [self.pieces(t) for t in texts]
        pieces = set().union(*made)
        self.learn(pieces)
        out = [b"".join(map(self.known.__getitem__, p)) for p in made]
        for p in pieces:
            if len(p[0] if isinstance(p, tuple) else p) > LONG:
                del self.known[p]
        return out

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.merges.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def worker_encoder(path: str, make: Callable[[str], Encoder] = lambda p: Encoder(Merges(p))) -> Encoder:
    """The encoder of this worker process, kept between tasks that use the same tokenizer."""
    if path not in ENCODERS:
        ENCODERS.clear()
        ENCODERS[path] = make(path)
    return ENCODERS[path]


ENCODERS: dict[str, Encoder] = {}
