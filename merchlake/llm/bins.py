"""Bin packing within a single task. A bin is a list of item lengths; items of equal length are interchangeable."""

from collections import defaultdict
from heapq import heapify, heappop, heappush
from itertools import combinations_with_replacement

Bin = list[int]
Items = tuple[int, ...]

# (outgoing items, donor bin index, incoming items), relative to the receiving bin.
Exchange = tuple[Items, int, Items]

# Allowed (outgoing, incoming) item counts: a move, a 1-for-1 swap, and a 2-for-1 swap in either direction.
EXCHANGES = ((0, 1), (1, 1), (2, 1), (1, 2))


def swap_search(bins: list[Bin], capacity: int) -> list[Bin]:
    """Apply `EXCHANGES` between underfull bins until none can be filled further from an emptier one; drop empty bins.

    Moving d from a bin with load b to one with load a >= b increases the sum of squared loads by 2d(a - b + d). The
    search therefore terminates, and it concentrates free space in fewer and fewer bins until those are empty.
    """
    bins = [list(items) for items in bins]
    while _Sweep(
        [items for items in bins if 0 < sum(items) < capacity], capacity
    ).run():
        pass
    return [items for items in bins if items]


class _Sweep:
    """A local search pass that processes each bin once, fullest first, filling it from the unprocessed bins."""

    def __init__(self, bins: list[Bin], capacity: int) -> None:
        self._bins, self._capacity = bins, capacity
        self._waiting = dict(enumerate(map(sum, bins)))
        self._turns = [(-load, bin_index) for bin_index, load in self._waiting.items()]
        heapify(self._turns)
        # Keyed by item count: a heap of (load, bin index, items) per total length, and a bitset of those lengths.
        self._offers = {1: defaultdict(list), 2: defaultdict(list)}
        self._on_offer = {1: 0, 2: 0}
        for bin_index in self._waiting:
            self._publish(bin_index)

    def run(self) -> bool:
        """Update the bins in place and return whether any changed."""
        changed = False
        while self._turns:
            negated_load, bin_index = heappop(self._turns)
            if self._waiting.get(bin_index) == -negated_load:
                del self._waiting[bin_index]
                while exchange := self._best_fit(self._bins[bin_index]):
                    self._exchange(self._bins[bin_index], *exchange)
                    changed = True
        return changed

    def _best_fit(self, receiver: Bin) -> Exchange | None:
        """Return the exchange that minimises the bin's free space, breaking ties by fewest items."""
        free_space = self._capacity - sum(receiver)
        best_gain = 0
        best_exchange = None
        for num_outgoing, num_incoming in EXCHANGES:
            for outgoing in _item_combinations(receiver, num_outgoing):
                if best_gain == free_space:
                    return best_exchange
                if candidate := self._largest_offer(
                    num_incoming, sum(outgoing) + best_gain, sum(outgoing) + free_space
                ):
                    _, donor_index, incoming = candidate
                    best_gain = sum(incoming) - sum(outgoing)
                    best_exchange = (outgoing, donor_index, incoming)
        return best_exchange

    def _exchange(
        self, receiver: Bin, outgoing: Items, donor: int, incoming: Items
    ) -> None:
        for source, target, items in (
            (receiver, self._bins[donor], outgoing),
            (self._bins[donor], receiver, incoming),
        ):
            for length in items:
                source.remove(length)
                target.append(length)
        self._waiting[donor] = sum(self._bins[donor])
        if self._bins[donor]:
            heappush(self._turns, (-self._waiting[donor], donor))
            self._publish(donor)

    def _publish(self, bin_index: int) -> None:
        for count, candidates in self._offers.items():
            for items in _item_combinations(self._bins[bin_index], count):
                heappush(
                    candidates[sum(items)], (self._waiting[bin_index], bin_index, items)
                )
                self._on_offer[count] |= 1 << sum(items)

    def _largest_offer(
        self, count: int, lower: int, upper: int
    ) -> tuple[int, int, Items] | None:
        """Find the ``count`` items with the largest total length in (``lower``, ``upper``].

        Prefers the emptiest bin and discards stale heap entries.
        """
        while (
            length := (self._on_offer[count] & (2 << upper) - 1).bit_length() - 1
        ) > lower:
            candidates = self._offers[count][length]
            while (
                candidates and self._waiting.get(candidates[0][1]) != candidates[0][0]
            ):
                heappop(candidates)
            if candidates:
                return candidates[0]
            self._on_offer[count] ^= 1 << length
        return None


def _item_combinations(items: Bin, count: int) -> list[Items]:
    """Return the distinct combinations of ``count`` <= 2 items. There are few, as few distinct lengths fit in a bin."""
    combos = combinations_with_replacement(dict.fromkeys(items), count)
    return [
        combo
        for combo in combos
        if count < 2 or combo[0] != combo[1] or items.count(combo[0]) > 1
    ]
