"""Unigram tokenization: the most likely pieces of each word, by Viterbi over a trie.

The vocabulary comes from a SentencePiece model file. A double-array trie over the pieces' bytes
is walked for many words at once in array operations. Characters that no piece covers are
spelled as byte pieces. White space is part of the pieces, as the marker U+2581, so decoding
gives the text back exactly, unless the text itself holds that character.

A file of the byte-pair kind ranks its pieces and has no probabilities; the log score of rank r
is then -log(r + 1), as word frequencies fall about as 1/r.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField

from cadenza.llm.frames import append_columns, texts_of

MARK = "▁"
#: How far below the worst piece an uncovered character scores.
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 200_000
#: Bytes of words that are segmented together.
BYTES_AT_ONCE = 1 << 20
#: Words of more bytes are segmented one by one, in stretches of so many bytes.
LONG_WORD, STRETCH = 256, 1 << 18
_RUNS = re.compile(r" ( *[^ ]*)")


class DoubleArray:
    """A trie in two arrays: state s goes on byte b to t = base[s] + b if check[t] == s."""

    def __init__(self, keys: list[tuple[bytes, int]]):
        room = 1 << 12
        self.base, self.check, self.value = np.zeros(room, np.int32), np.full(room, -1, np.int32), np.full(room, -1, np.int32)
        children: list[dict[int, int]] = [{}]
        values = {}
        for key, value in keys:
            node = 0
            for byte in key:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            values[node] = value
        self.check[0] = 0
        state, free, crowd = {0: 0}, 257, 257  # the first free place; where nodes with several children go on
        for node in range(len(children)):
            labels = np.array(sorted(children[node]), np.int32)
            if node in values:
                self.value[state[node]] = values[node]
            if not len(labels):
                continue
            while free < len(self.check) - 1 and self.check[free] >= 0:
                free += 1
            base = free - int(labels[0]) if len(labels) == 1 else crowd
            while True:
                if base + 256 >= len(self.check):
                    grow = len(self.check)
                    self.base = np.concatenate([self.base, np.zeros(grow, np.int32)])
                    self.check = np.concatenate([self.check, np.full(grow, -1, np.int32)])
                    self.value = np.concatenate([self.value, np.full(grow, -1, np.int32)])
                if (self.check[base + labels] < 0).all():
                    break
                base += 1
            crowd = crowd if len(labels) == 1 else base
            self.base[state[node]] = base
            self.check[base + labels] = state[node]
            for byte in labels.tolist():
                state[children[node][byte]] = base + byte

    def step(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        """The next states, -1 where there is none."""
        to = self.base[states] + data
        return np.where((self.check[to] == states) & (self.base[states] > 0), to, -1)


class UnigramModel:
    """Pieces with log scores; ``encode`` and ``decode`` work on lists of texts."""

    def __init__(self, pieces: list[str], scores: list[float], unknown: int, bytes_from: int):
        """``bytes_from`` is the id of the piece for byte 0; the other bytes' pieces follow it."""
        self.bytes_from = bytes_from
        self.spelling = [p.encode().replace(MARK.encode(), b" ") for p in pieces]
        special = set(range(bytes_from, bytes_from + 256))
        for byte in range(256):
            self.spelling[bytes_from + byte] = bytes([byte])
        normal = [i for i, p in enumerate(pieces) if i not in special and i != unknown and p and not re.fullmatch(r"</?s>", p)]
        for i in set(range(len(pieces))) - set(normal) - special:
            self.spelling[i] = b""
        if any(b" " in self.spelling[i].lstrip(b" ") for i in normal):
            raise ValueError("a piece spans two words; words can't be segmented on their own")
        self.scores = np.array(scores, np.float32)
        self.unknown_score = np.float32(self.scores[normal].min() - UNKNOWN_PENALTY)
        self.trie = DoubleArray([(self.spelling[i], i) for i in normal])
        self.known: dict[str, bytes] = {}

    @staticmethod
    def load(model_file: str) -> UnigramModel:
        from sentencepiece import SentencePieceProcessor

        file = SentencePieceProcessor(model_file=model_file)
        ids = range(file.vocab_size())
        scores = [file.get_score(i) for i in ids]
        first = next(i for i in ids if file.is_byte(i))
        ranked = [i for i in ids if not (file.is_byte(i) or file.is_control(i) or file.is_unknown(i) or file.is_unused(i))]
        steps = np.array([scores[i] for i in ranked if scores[i] > -1e6])
        if len(steps) and np.array_equal(steps, np.round(steps)):  # ranks, not log probabilities
            scores = (-np.log1p(np.maximum(0, -np.clip(scores, -float(len(scores)), 0)))).tolist()
        return UnigramModel([file.id_to_piece(i) for i in ids], scores, file.unk_id(), first)

    def segment(self, words: list[bytes]) -> list[np.ndarray]:
        """The best pieces of each word, words being bytes with a space for the marker."""
        out: list[np.ndarray] = [np.empty(0, np.int32)] * len(words)
        order = []
        for i, word in enumerate(words):
            if len(word) > LONG_WORD:
                out[i] = self._viterbi_of_one(word)
            else:
                order.append(i)
        order.sort(key=lambda i: len(words[i]))
        at = 0
        while at < len(order):
            end = at + 1
            while end < len(order) and (end + 1 - at) * (len(words[order[end]]) + 1) <= BYTES_AT_ONCE:
                end += 1
            for i, ids in zip(order[at:end], self._viterbi([words[i] for i in order[at:end]])):
                out[i] = ids
            at = end
        return out

    def _viterbi(self, words: list[bytes]) -> list[np.ndarray]:
        sizes = np.array([len(w) for w in words])
        width = int(sizes.max(initial=0))
        data = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width).astype(np.int32)
        best = np.full((len(words), width + 5), -np.inf, np.float32)
        piece, back = np.full(best.shape, -1, np.int32), np.zeros(best.shape, np.int32)
        best[:, 0] = 0
        lead = np.select([data < 0x80, data < 0xE0, data < 0xF0], [1, 2, 3], 4)
        for start in range(width):
            rows = np.flatnonzero((best[:, start] > -np.inf) & (start < sizes))
            single = np.zeros(len(words), bool)
            open_rows, states, end = rows, np.zeros(len(rows), np.int32), start
            while len(open_rows):
                states = self.trie.step(states, data[open_rows, end])
                end += 1
                on = (states >= 0) & (end <= sizes[open_rows])
                open_rows, states = open_rows[on], states[on]
                ids = self.trie.value[states]
                some = ids >= 0
                r, i = open_rows[some], ids[some]
                single[r[lead[r, start] == end - start]] = True
                score = best[r, start] + self.scores[i]
                better = score > best[r, end]
                r = r[better]
                best[r, end], piece[r, end], back[r, end] = score[better], i[better], start
                going = end < sizes[open_rows]
                open_rows, states = open_rows[going], states[going]
            r = rows[~single[rows]]
            if len(r):
                to = np.minimum(start + lead[r, start], sizes[r])
                score = best[r, start] + self.unknown_score
                better = score > best[r, to]
                r, to = r[better], to[better]
                best[r, to], piece[r, to], back[r, to] = score[better], -1, start
        found: list[list[np.ndarray]] = []
        rows, ends = np.arange(len(words)), sizes.copy()
        who, what = [], []
        while len(rows := rows[ends[rows] > 0]):
            end = ends[rows]
            ids, start = piece[rows, end], back[rows, end]
            unknown = ids < 0
            who.append(rows[~unknown])
            what.append(ids[~unknown])
            for k in range(4, 0, -1):  # the bytes of uncovered characters, last first
                r = unknown & (end - start >= k)
                who.append(rows[r])
                what.append(self.bytes_from + data[rows[r], start[r] + k - 1])
            ends[rows] = start
        if not who:
            return [np.empty(0, np.int32)] * len(words)
        who, what = np.concatenate(who)[::-1], np.concatenate(what)[::-1]
        order = np.argsort(who, kind="stable")
        return np.split(what[order].astype(np.int32), np.cumsum(np.bincount(who, minlength=len(words)))[:-1])

    def _viterbi_of_one(self, word: bytes) -> np.ndarray:
        """The best pieces of a long word, such as a text in a script without spaces.

        The pieces that start at any character of a stretch are looked up together, so that only the choice
        among them goes through the word step by step.
        """
        data = np.frombuffer(word, np.uint8).astype(np.int32)
        size = len(data)
        lead = np.select([data < 0x80, data < 0xE0, data < 0xF0], [1, 2, 3], 4)
        best, piece, back = array("d", [-np.inf]) * (size + 1), array("i", [-1]) * (size + 1), array("q", [0]) * (size + 1)
        best[0] = 0.0
        for first in range(0, size, STRETCH):
            part = data[first:first + STRETCH]
            starts = first + np.flatnonzero((part & 0xC0) != 0x80)
            alone = np.zeros(len(part), bool)  # characters that are pieces themselves
            found = []
            at, end, states = starts, starts, np.zeros(len(starts), np.int32)
            while len(at):
                states = self.trie.step(states, data[end])
                on = states >= 0
                at, end, states = at[on], end[on] + 1, states[on]
                ids = self.trie.value[states]
                some = ids >= 0
                found.append((at[some], end[some], ids[some]))
                alone[at[some & (end - at == lead[at])] - first] = True
                on = end < size
                at, end, states = at[on], end[on], states[on]
            bare = starts[~alone[starts - first]]
            found.append((bare, np.minimum(bare + lead[bare], size), np.full(len(bare), -1, np.int32)))
            at, end, ids = map(np.concatenate, zip(*found))
            order = np.argsort(at, kind="stable")
            score = np.where(ids < 0, self.unknown_score, self.scores[ids]).astype(float)
            for a, e, i, s in zip(*(column[order].tolist() for column in (at, end, ids, score))):
                s += best[a]
                if s > best[e]:
                    best[e], piece[e], back[e] = s, i, a
        out, end = [], size
        while end > 0:
            start = back[end]
            if piece[end] >= 0:
                out.append(piece[end])
            else:
                out.extend(self.bytes_from + byte for byte in reversed(word[start:end]))
            end = start
        return np.array(out[::-1], np.int32)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text, which is read as if a space stood before it; none for an empty one."""
        cut = [(_RUNS.findall(" " + t) if "  " in t or t[0] == " " else t.split(" ")) if t else [] for t in texts]
        known = self.known
        new = list(set().union(*cut).difference(known))
        for piece, ids in zip(new, self.segment([b" " + p.encode("utf-8", "surrogatepass") for p in new])):
            known[piece] = ids.tobytes()
        out = [np.frombuffer(b"".join(map(known.__getitem__, pieces)), np.int32) for pieces in cut]
        if len(known) > CACHED_WORDS:
            for piece in new:
                del known[piece]
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; the space before it is dropped, broken characters become U+FFFD."""
        return b"".join(map(self.spelling.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


@lru_cache(maxsize=2)
def unigram_model(model_file: str) -> UnigramModel:
    """The process's model for a file, shared by the tasks that it runs."""
    return UnigramModel.load(model_file)


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", ids: str = "piece_ids",
                  restored: str = "restored") -> DataFrame:
    """Add the piece ids of whole texts, and whether decoding them gave the text back.

    Null texts count as empty and have no ids. ``restored`` is false only for texts that hold
    the white-space marker itself.
    """
    def compute():
        model = unigram_model(model_file)

        def apply(column: pa.Array) -> list[pa.Array]:
            texts = texts_of(column)
            found = model.encode(texts)
            offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
            values = np.concatenate(found) if found else np.empty(0, np.int32)
            return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)),
                    pa.array([model.decode(i) == t for i, t in zip(found, texts)], pa.bool_())]

        return apply

    return append_columns(docs, text, [StructField(ids, ArrayType(IntegerType())), StructField(restored, BooleanType())], compute)
