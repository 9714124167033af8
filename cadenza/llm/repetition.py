"""Periodic runs in texts: stretches of words that repeat with a fixed period.

A run is a longest stretch of consecutive words in which words one period apart are equal, at
least two periods long. The search uses a dictionary of basic factors: for every length that is a
power of two, each place in a text gets a name, and places with equal names start equal
sequences of that length. Periods of one to two such lengths are read off as follows.

* Places of one name, in order, are joined to chains wherever neighbours lie at most half a length
  apart. All gaps of a chain are equal then, as the sequence has that gap as its period: a chain
  is an arithmetic progression, however often a word repeats.
* A chain of several places proposes its gap. Its first place also proposes the distances to the places
  of other chains less than two lengths away. Other pairs only repeat what these say, one gap
  further on.
* A proposal counts where the run starts, that is, where the words before the two places
  differ. It is extended to the right by comparing names of ever shorter lengths.
* A stretch found with several periods keeps the smallest.

The work is about n log n for n words, for repetitive texts too. Places whose sequence occurs once
in a text take no part in the search for longer ones, which leaves little of ordinary prose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from cadenza.llm.frames import append_columns

#: Words in the shortest run that counts.
SHORTEST = 12
#: Words that a task searches at a time; a longer text is searched alone.
WORDS_AT_ONCE = 200_000
RUN = StructType([StructField(n, LongType()) for n in ("start", "length", "period")])


def _names(keys: np.ndarray, places: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Equal numbers for places with equal keys, other negative ones for places without an equal.

    Also returns the places that have an equal, sorted by name and place, and their names.
    """
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    shared = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    group = np.cumsum(~np.concatenate([[False], same])) - 1
    names = -1 - np.arange(total + 1)
    found, group = places[order[shared]], group[shared]
    names[found] = group
    return names, found, group


def _spans(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (k, m) for each k and each m from ``low[k]`` up to, not with, ``high[k]``."""
    count = np.maximum(high - low, 0)
    k = np.repeat(np.arange(len(low)), count)
    return k, np.arange(len(k)) - np.repeat(np.cumsum(count) - count, count) + low[k]


def _proposals(place: np.ndarray, name: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places less than two lengths apart that start every run with such a period."""
    key = name * (place.max() + 2 * length + 1) + place
    chained = np.concatenate([[False], (name[1:] == name[:-1]) & (place[1:] - place[:-1] <= length // 2)])
    first = np.flatnonzero(~chained)
    after = np.append(first[1:], len(place))
    several = after - first > 1
    own = first[several]
    k, later = _spans(after, np.searchsorted(key, key[first] + 2 * length))
    m, earlier = _spans(np.searchsorted(key, key[first] - 2 * length, "right"), first)
    use = chained[earlier]  # the others were proposed by their own chain
    return (place[np.concatenate([own, first[k], earlier[use]])],
            place[np.concatenate([own + 1, later, first[m[use]]])])


def find_runs(words: np.ndarray, sizes: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """Runs in texts given as word numbers one after the other, and each text's number of words.

    Returns rows of ``start, length, period`` by start and period; starts count through all texts.
    """
    total = len(words)
    if total < shortest:
        return np.zeros((0, 3), np.int64)
    text = np.repeat(np.arange(len(sizes)), sizes)
    end = np.cumsum(sizes)[text]
    names, place, name = _names(text * (words.max() + 1) + words, np.arange(total), total)
    levels, length, found = [names], 1, []
    while True:
        if 2 * length > (shortest + 1) // 2 and len(place):  # shorter periods have longer equal stretches
            i, j = _proposals(place, name, length)
            period = j - i
            starts = (i == 0) | (levels[0][i - 1] != levels[0][j - 1])
            if len(found):
                tail = np.minimum(j + period - length, total)
                starts &= (period >= length) & (names[tail] == names[np.maximum(tail - period, 0)])
            found.append(np.stack([i[starts], period[starts]]))
        place = np.sort(place)
        place = place[place + 2 * length <= end[place]]
        second = names[place + length]
        place, second = place[second >= 0], second[second >= 0]
        if not len(place):
            break
        names, place, name = _names(names[place] * (total + 1) + second, place, total)
        length *= 2
        levels.append(names)
    if not found:
        return np.zeros((0, 3), np.int64)
    start, period = np.concatenate(found, axis=1)
    reach = start + period
    for k in range(len(levels) - 1, -1, -1):
        moving = np.arange(len(start))
        while len(moving):
            at = reach[moving]
            fits = levels[k][at] == levels[k][at - period[moving]]
            moving = moving[fits]
            reach[moving] += 1 << k
    runs = np.stack([start, reach - start, period], axis=1)
    runs = runs[runs[:, 1] >= np.maximum(shortest, 2 * period)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])[:len(runs)]
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _groups(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts with a bounded number of words, or a single text."""
    first, held = 0, 0
    for k, size in enumerate(sizes.tolist()):
        if held and held + size > WORDS_AT_ONCE:
            yield first, k
            first, held = k, 0
        held += size
    yield first, len(sizes)


def _repeats(texts: pa.Array, shortest: int) -> list[pa.Array]:
    split = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    words, parent = split.flatten(), pc.list_parent_indices(split)
    real = pc.not_equal(words, "")
    words, parent = words.filter(real), parent.filter(real).to_numpy()
    sizes = np.bincount(parent, minlength=len(texts))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    found = [np.zeros((0, 3), np.int64)]
    for low, high in _groups(sizes):
        some = find_runs(numbers[starts[low]:starts[high]], sizes[low:high], shortest)
        found.append(some + [starts[low], 0, 0])
    runs = np.concatenate(found)
    change = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    ends = np.concatenate([[0], np.cumsum(np.bincount(parent[kept], minlength=len(texts)))]).astype(np.int32)
    collapsed = pc.binary_join(pa.ListArray.from_arrays(ends, words.filter(pa.array(kept))), pa.scalar(" ", words.type))
    owner = np.searchsorted(starts, runs[:, 0], "right") - 1
    rows = pa.StructArray.from_arrays(
        [pa.array(c) for c in (runs[:, 0] - starts[owner], runs[:, 1], runs[:, 2])], names=RUN.fieldNames())
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    return [pa.ListArray.from_arrays(offsets, rows), collapsed.cast(pa.string())]


def periodic_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed",
                  shortest: int = SHORTEST) -> DataFrame:
    """Add the periodic runs of each text, and the text with every run cut to its first period.

    ``runs`` lists ``start, length, period`` in words, by start and period. ``collapsed`` has the
    remaining words, joined by single spaces. Words are separated by ASCII white space. A null or empty text
    has no runs and an empty ``collapsed``. Rows and other columns stay as they are; columns with the new names are
    replaced.
    """
    fields = [StructField(runs, ArrayType(RUN)), StructField(collapsed, StringType())]
    return append_columns(docs, text, fields, lambda: lambda column: _repeats(column, shortest))


def longest_run(runs: str = "runs"):
    """The run of greatest length in a list of runs; ties go to the smallest start, then period. Null if none."""
    ranked = F.transform(F.col(runs), lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"),
                                                         (-r.period).alias("period")))
    best = F.array_max(ranked)
    return F.when(best.isNotNull(), F.struct((-best.start).alias("start"), best.length.alias("length"),
                                             (-best.period).alias("period")))
