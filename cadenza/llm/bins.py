"""As few bins as possible for items of whole-number sizes, given how many items have each size.

Working on the counts keeps the problem as small as the number of sizes, however many items there are: a
filling, the sizes that share a bin, is chosen once for all bins that get it.

Best fit by falling size gives a first solution. If it needs more bins than a lower bound, bin completion
looks for a better one: the largest open item goes into a bin, the undominated fillings of the rest are
tried, fullest first, and what remains is solved in the same way. A filling is dominated if one open item could take
the place of one or more of its items without leaving more waste than the bin has. A branch ends when its waste
leaves no room for fewer bins than the best solution so far.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np

#: Nodes that the search for fewer bins may visit, and fillings that it lists at each. They bound the time of
#: a search that best fit mostly spares; the items are packed in any case.
EFFORT = 2_000
WIDTH = 30

#: Sizes in a bin, largest first, each with its number of items, and how many bins hold them.
Filling = tuple[tuple[tuple[int, int], ...], int]


def lower_bound(counts: dict[int, int], capacity: int) -> int:
    """A number of bins that no packing can beat: waste beside large items is counted for every threshold.

    For each threshold up to half a bin, items over half need bins of their own. Those that leave room for the
    threshold can take in smaller items, but only items of at least the threshold count.
    """
    number = np.zeros(capacity + 1, np.int64)
    number[list(counts)] = list(counts.values())
    items, weight = np.cumsum(number), np.cumsum(number * np.arange(capacity + 1))
    half = capacity // 2
    least = np.arange(1, half + 1)
    shared = items[capacity - least] - items[half]
    room = shared * capacity - (weight[capacity - least] - weight[half])
    small = weight[half] - weight[least - 1]
    over = np.maximum(0, -(-(small - room) // capacity))
    return int(max(-(-weight[-1] // capacity), items[-1] - items[half] + over.max(initial=0)))


def best_fit(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Items by falling size, each in the fullest bin that has room for it."""
    rooms: list[int] = []
    bins: dict[int, list[tuple[tuple[tuple[int, int], ...], int]]] = {}

    def put(items: tuple[tuple[int, int], ...], room: int, times: int) -> None:
        if times:
            if room not in bins:
                bins[room] = []
                insort(rooms, room)
            bins[room].append((items, times))

    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            at = bisect_left(rooms, size)
            if at == len(rooms):
                items, room, times = (), capacity, -(-left // (capacity // size))
            else:
                room = rooms[at]
                items, times = bins[room].pop()
                if not bins[room]:
                    del bins[room], rooms[at]
            each = room // size  # the fullest bin stays the fullest until nothing more fits
            full = min(times, left // each)
            put((*items, (size, each)), room - each * size, full)
            left -= full * each
            if full < times and left:
                put((*items, (size, left)), room - left * size, 1)
                full, left = full + 1, 0
            put(items, room, times - full)
    return [found for room in bins.values() for found in room]


def _up_to(sums: int, more: int) -> int:
    """The numbers with a bit in ``sums``, and all that are at most ``more`` larger."""
    reach = 0
    while reach < more:
        step = min(reach + 1, more - reach)
        sums |= sums << step
        reach += step
    return sums


def _dominated(items: list[int], waste: int, open_sizes: int) -> bool:
    """Whether an open size, each a bit of ``open_sizes``, could replace some items of a filling."""
    single = several = 0
    for size in items:
        several |= (single | several) << size
        single |= 1 << size
    larger = _up_to(single << 1, waste - 1) if waste else 0
    return bool((_up_to(several, waste) | larger) & open_sizes)


def fillings(counts: Counter, room: int, waste: int) -> list[list[int]]:
    """Undominated ways to fill ``room`` with open items, at most ``waste`` short of full, fullest first."""
    sizes = sorted((s for s, n in counts.items() if n and s <= room), reverse=True)
    found, steps = [], 0
    totals = [0] * (len(sizes) + 1)
    for k in range(len(sizes) - 1, -1, -1):
        totals[k] = totals[k + 1] + sizes[k] * counts[sizes[k]]
    stack: list[tuple[int, int, list[int]]] = [(0, room, [])]
    while stack and len(found) < WIDTH and steps < 20 * WIDTH:
        k, left, items = stack.pop()
        steps += 1
        while k < len(sizes) and sizes[k] > left:
            k += 1
        if k == len(sizes):
            if left <= waste:
                taken = Counter(items)
                open_sizes = sum(1 << s for s in sizes if counts[s] > taken[s])
                if not _dominated(items, left, open_sizes):
                    found.append(items)
                    if not left and len(items) <= 1:
                        break  # nothing beats a full bin with one item more
            continue
        if left - totals[k] > waste:
            continue
        size = sizes[k]
        for n in range(min(left // size, counts[size]) + 1):
            stack.append((k + 1, left - n * size, items + [size] * n))
    return sorted(found, key=lambda f: (-sum(f), len(f)))


def complete_bins(counts: dict[int, int], capacity: int, bins: int, target: int, effort: int = EFFORT) -> list[Filling] | None:
    """A solution with fewer than ``bins`` bins, the best that the search finds, or None."""
    open_items, total = Counter(counts), sum(s * n for s, n in counts.items())
    best, chosen, used, wasted = None, [], 0, 0

    def branches() -> Iterator[tuple[tuple[tuple[int, int], ...], int, int]]:
        largest = max(s for s, n in open_items.items() if n)
        allowed = (bins - 1) * capacity - total - wasted
        if allowed < 0 or used + lower_bound({s: n for s, n in open_items.items() if n}, capacity) >= bins:
            return
        open_items[largest] -= 1
        found = fillings(open_items, capacity - largest, allowed)
        open_items[largest] += 1
        for items in found:
            packed = Counter([largest, *items])
            waste = capacity - largest - sum(items)
            times = min(open_items[s] // n for s, n in packed.items())
            if waste:
                times = min(times, allowed // waste)
            for repeat in dict.fromkeys((-(-times // 2), 1)):  # common fillings are used in bulk
                yield tuple(sorted(packed.items(), reverse=True)), waste, repeat

    levels = [branches()]
    while levels and effort:
        if len(chosen) == len(levels):  # take back what this level chose before
            items, waste, times = chosen.pop()
            used, wasted = used - times, wasted - waste * times
            for size, n in items:
                open_items[size] += n * times
        step = next(levels[-1], None)
        if step is None:
            levels.pop()
            continue
        effort -= 1
        items, waste, times = step
        chosen.append(step)
        used, wasted = used + times, wasted + waste * times
        for size, n in items:
            open_items[size] -= n * times
        if used >= bins:
            levels.append(iter(()))
        elif not any(open_items.values()):
            best, bins = [(i, t) for i, _, t in chosen], used
            if bins <= target:
                break
            levels.append(iter(()))
        else:
            levels.append(branches())
    return best


def pack_counts(counts: dict[int, int], capacity: int, effort: int = EFFORT) -> list[Filling]:
    """Fillings that hold every item; sizes are from 1 to ``capacity``."""
    counts = {s: n for s, n in counts.items() if n}
    first = best_fit(counts, capacity)
    bins, target = sum(times for _, times in first), lower_bound(counts, capacity)
    if bins <= target:
        return first
    return complete_bins(counts, capacity, bins, target, effort) or first
