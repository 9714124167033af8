"""Toxic documents by a support vector machine over gapped letter sequences.

The string kernel of two words counts the four-letter subsequences they share, each weighted
down by the letters it skips, so that insults with inserted or spaced-out characters stay close
to the plain ones. Nyström's method represents words by their kernel values with landmark words,
on which a linear machine is trained. As the kernel is an inner product over subsequences, the
trained machine folds into one weight per subsequence, and a word costs a few table lookups.

Labels belong to documents. Training looks for the word of each toxic document that betrays it:
it starts from words that toxic documents share and others lack, and alternates between training
and choosing the worst word of each labelled document.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from cadenza.llm.frames import append_columns, texts_of

#: Labelled documents that training uses, a fixed choice by the hash of their ids: toxic and other ones.
TOXIC_SAMPLE, OTHER_SAMPLE = 1_500, 6_000
LANDMARKS = 512
#: Decay for each skipped letter, and the letters that a subsequence may span.
DECAY, SPAN = 0.6, 5
#: Letters of a word that are looked at together; longer words are covered by overlapping windows.
WINDOW, STEP = 16, 8
#: Letters from which on a word may be one with all its gaps filled.
FILLED = 8
ROUNDS = 4
#: A word is telling if toxic documents have it more than so many times as often; labels may be wrong.
MISLABELLED = 20
#: Words of other documents that a round may add; a toxic document's worst word counts above this margin.
NEGATIVES, WITNESS = 3_000, -0.6
CACHED_WORDS = 200_000
_START, _END = 63, 62
#: Size of the table of subsequence weights, in which subsequences have their place by hash.
TABLE_BITS = 20
#: Digits and signs that stand for letters.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
_SPACED = re.compile(r"(?<!\S)(?:\S ){2,}\S(?!\S)")
_OFFSETS = [(i, j, k) for k in range(3, SPAN) for j in range(2, k) for i in range(1, j)]


def _code(char: str) -> int:
    """A letter's number: a-z, then others by hash; 0 for characters that are skipped."""
    char = LOOKALIKES.get(char, char)
    if "a" <= char <= "z":
        return ord(char) - 96
    return 27 + ord(char) % 35 if unicodedata.category(char)[0] == "L" else 0


class _Codes(dict):
    def __missing__(self, point: int) -> str:
        self[point] = chr(_code(chr(point)))
        return self[point]


_CODES = _Codes()


def words_of(text: str) -> set[str]:
    """The distinct words of a text, with spaced-out words put together as well."""
    text = text.lower()
    words = set(text.split())
    for match in _SPACED.findall(text):
        words.add(match.replace(" ", ""))
    return words


def _subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Window number, subsequence number and weight of all subsequences, and each window's word.

    The weights of a window have norm 1.
    """
    owner, windows = [], []
    for k, word in enumerate(words):
        letters = word.translate(_CODES).replace("\0", "")
        if len(letters) <= WINDOW:
            windows.append(letters)
            owner.append(k)
        else:
            cut = [letters[at:at + WINDOW] for at in range(0, len(letters) - WINDOW + STEP, STEP)]
            windows += cut
            owner += [k] * len(cut)
    width = WINDOW + 2 + SPAN
    grid = np.frombuffer("".join((chr(_START) + w + chr(_END)).ljust(width, "\0") for w in windows).encode("latin-1"), np.uint8)
    grid = grid.reshape(-1, width).astype(np.int32)
    who, what, weight = [], [], []
    for i, j, k in _OFFSETS:
        a, b, c, d = (grid[:, at:at + WINDOW + 2] for at in (0, i, j, k))
        real = np.nonzero(d)
        spelled = (((a << 6 | b) << 6 | c) << 6 | d)[real].astype(np.uint32)
        who.append(real[0])
        what.append((spelled * np.uint32(2654435761) >> np.uint32(32 - TABLE_BITS)).astype(np.int64))
        weight.append(np.full(len(real[0]), DECAY ** (k - 3), np.float32))
    who, what, weight = np.concatenate(who), np.concatenate(what), np.concatenate(weight)
    norm = np.sqrt(np.bincount(who, weight**2, len(windows)))
    return who, what, weight / norm[who], np.array(owner, np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for each subsequence of four letters, and how margins become probabilities."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    middle: float = 0.0

    def margins(self, words: list[str]) -> np.ndarray:
        """How far each word lies on the toxic side, by its worst window."""
        out = np.full(len(words), -np.inf)
        for start in range(0, len(words), 4096):
            who, what, weight, owner = _subsequences(words[start:start + 4096])
            scores = np.bincount(who, weight * self.weights[what], len(owner)) + self.bias
            np.maximum.at(out, start + owner, scores)
        return out

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (margin - self.middle), -30, 30)))

    def scorer(self) -> Callable[[list[str]], np.ndarray]:
        """Scores of whole texts, each by its worst word; keeps the margins of common words.

        Every second letter of a word is also read as a word, for insults with a letter in each gap.
        """
        known: dict[str, float] = {}

        def score(texts: list[str]) -> np.ndarray:
            bags = [words_of(t) for t in texts]
            new = list(set().union(*bags).difference(known))
            margins = self.margins(new)
            filled = [i for i, word in enumerate(new) if FILLED <= len(word) <= 2 * WINDOW]
            margins[filled] = np.maximum(margins[filled], self.margins([new[i][::2] for i in filled]))
            known.update(zip(new, margins.tolist()))
            worst = np.array([max(map(known.__getitem__, bag), default=-np.inf) for bag in bags])
            if len(known) > CACHED_WORDS:
                for word in new:
                    del known[word]
            return self.probability(worst)

        return score


def _train_machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps; the last column of x is 1."""
    w = np.zeros(x.shape[1])
    support = np.ones(len(y), bool)
    for _ in range(30):
        some = x[support] * cost[support, None]
        w = np.linalg.solve(some.T @ x[support] + np.eye(len(w)), some.T @ y[support])
        before, support = support, y * (x @ w) < 1
        if np.array_equal(before, support):
            break
    return w


def _fit(positive: list[str], negative: list[str], seen: np.ndarray) -> ToxicityModel:
    """Nyström features of the words, a linear machine on them, folded to subsequence weights.

    ``seen`` says how many texts have each word; errors on common words cost more.
    """
    pick, landmarks = np.random.default_rng(1), []
    for words, often in ((positive, seen[:len(positive)]), (negative, seen[len(positive):])):
        order = np.argsort(-often, kind="stable")  # the commonest words, and a choice of the others
        order[LANDMARKS // 4:] = pick.permutation(order[LANDMARKS // 4:])
        landmarks += [words[i] for i in order[:LANDMARKS // 2]]
    who, what, weight, owner = _subsequences(landmarks)
    places = np.unique(what)  # of the subsequences that landmarks have
    table = np.zeros((len(places) + 1, len(owner)), np.float32)
    np.add.at(table, (np.searchsorted(places, what), who), weight)

    def kernel(words: list[str]) -> np.ndarray:
        rows = []
        for at in range(0, len(words), 256):
            who, what, weight, owner = _subsequences(words[at:at + 256])
            first = np.unique(owner, return_index=True)[1]
            row = np.searchsorted(places, what)
            shared = np.nonzero(places[np.minimum(row, len(places) - 1)] == what)[0]
            out = np.zeros((len(owner), table.shape[1]), np.float32)
            order = shared[np.argsort(who[shared], kind="stable")]
            if len(order):
                starts = np.flatnonzero(np.diff(who[order], prepend=-1))
                out[who[order][starts]] = np.add.reduceat(table[row[order]] * weight[order, None], starts, axis=0)
            rows.append(out[first])
        return np.concatenate(rows)

    values, vectors = np.linalg.eigh((table.T @ table).astype(np.float64))
    good = values > 1e-4 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    x = kernel(positive + negative) @ root
    y = np.array([1.0] * len(positive) + [-1.0] * len(negative))
    cost = 10 * np.sqrt(np.maximum(seen, 1)) * np.where(y > 0, max(1.0, len(negative) / len(positive) / 10), 1.0)
    w = _train_machine(np.column_stack([x, np.ones(len(x))]), y, cost)
    weights = np.zeros(1 << TABLE_BITS, np.float32)
    weights[places] = table[:-1] @ (root @ w[:-1])
    return ToxicityModel(weights, float(w[-1]))


def train(texts: list[str], toxic: list[bool]) -> ToxicityModel:
    """Fit a model on labelled texts; without both labels it gives every text the toxic share."""
    place: dict[str, int] = {}
    bags = [np.unique(np.array([place.setdefault(w, len(place)) for w in words_of(t) if w.translate(_CODES).strip("\0")], np.int64))
            for t in texts]
    words = list(place)
    of_bad, of_fine = ([b for b, t in zip(bags, toxic) if bool(t) == kind and len(b)] for kind in (True, False))
    if not of_bad or not of_fine:
        share = (sum(toxic) + 1) / (len(toxic) + 2)
        return ToxicityModel(np.zeros(1 << TABLE_BITS, np.float32), 0.0, 1.0, -float(np.log(share / (1 - share))))
    in_bad, in_fine = (np.bincount(np.concatenate(group), minlength=len(words)) for group in (of_bad, of_fine))
    telling = np.where(in_bad > MISLABELLED * in_fine, in_bad, 0)
    total = np.bincount(in_bad + in_fine).astype(float)
    chance = total * (len(of_bad) / (len(of_bad) + len(of_fine))) ** np.arange(len(total))  # words that are telling by accident
    positive = np.flatnonzero(telling >= max(2, int((chance >= 0.5).nonzero()[0].max(initial=0)) + 1))
    if not len(positive):
        positive = np.array([int(telling.argmax())])
    certain = positive
    seen = np.where(telling > 0, 0, in_fine)
    common = np.argsort(-seen, kind="stable")[: int((seen > 0).sum())]
    negative = np.union1d(common[:1000], np.random.default_rng(2).permutation(common)[:NEGATIVES])
    for turn in range(ROUNDS):
        model = _fit([words[i] for i in positive], [words[i] for i in negative],
                     np.concatenate([telling[positive], seen[negative]]))
        margins = model.margins(words)
        if turn < ROUNDS - 1:
            hard = np.flatnonzero((seen > 0) & (margins > -0.8))
            negative = np.union1d(negative, hard[np.argsort(-margins[hard], kind="stable")[:NEGATIVES]])
            witness = np.array([b[(margins[b] - 9 * (seen[b] > 0)).argmax()] for b in of_bad])
            positive = np.union1d(witness, np.flatnonzero((telling > 1) & (margins > 0)))
            positive = np.union1d(certain, positive[(seen[positive] == 0) & (margins[positive] > WITNESS)])
    middle, slope = _calibrate(np.array([margins[b].max() for b in of_bad]), np.array([margins[b].max() for b in of_fine]))
    return ToxicityModel(model.weights, model.bias, slope, middle)


def _calibrate(high: np.ndarray, low: np.ndarray) -> tuple[float, float]:
    """Logistic curve over the margins of toxic and other texts, by Newton steps with a weak prior."""
    x, y = np.concatenate([high, low]), np.concatenate([np.ones(len(high)), np.zeros(len(low))])
    a, b = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        h, g = p * (1 - p) + 1e-9, p - y
        step = np.linalg.solve([[(h * x * x).sum() + 0.05, (h * x).sum()], [(h * x).sum(), h.sum() + 0.05]],
                               [(g * x).sum() + 0.05 * (a - 1), g.sum() + 0.05 * b])
        a, b = a - np.clip(step[0], -1, 1), b - np.clip(step[1], -1, 1)
    a = max(a, 0.1)
    return -b / a, a


def train_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   label: str = "toxic", usable: Column | None = None) -> ToxicityModel:
    """Fit on a bounded choice of labelled documents, the ones whose ids have the smallest hashes.

    ``usable`` is a condition on ``labels`` for rows that training may use. At most
    ``TOXIC_SAMPLE`` and ``OTHER_SAMPLE`` documents are used. The fit is one task, and the Spark
    driver receives the finished model.
    """
    known = labels.filter(F.col(doc_id).isNotNull() & F.col(label).isNotNull() & (F.lit(True) if usable is None else usable))
    known = known.groupBy(F.col(doc_id).alias("id")).agg(F.max(F.col(label)).cast("int").alias("label"))
    chosen = None
    for value, most in ((1, TOXIC_SAMPLE), (0, OTHER_SAMPLE)):
        some = known.filter(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(most)
        chosen = some if chosen is None else chosen.unionByName(some)
    found = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("t")).join(F.broadcast(chosen), "id")
    rows = found.groupBy("id").agg(F.min("t").alias("t"), F.first("label").alias("label"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = sorted((row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))), key=lambda r: r[0])
        model = train([t or "" for _, t, _ in sample], [label == 1 for *_, label in sample])
        yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "rest": [[model.bias, model.slope, model.middle]]})

    model = rows.repartition(1).mapInArrow(fit, "weights binary, rest array<double>").first()
    if model is None:  # nothing is labelled
        return train([], [])
    return ToxicityModel(np.frombuffer(model.weights, np.float32), *model.rest)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "toxicity") -> DataFrame:
    """Add the probability that the whole text is toxic; null and empty texts get the lowest one."""
    model = docs.sparkSession.sparkContext.broadcast(model)  # a table of 4 MB

    def compute():
        score = model.value.scorer()
        return lambda column: [pa.array(score(texts_of(column)), pa.float64())]

    return append_columns(docs, text, [StructField(output, DoubleType())], compute)
