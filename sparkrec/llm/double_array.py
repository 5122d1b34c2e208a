"""A trie of number sequences in two flat arrays, walked by many readers at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ABSENT = -1
# A node with more children gets a stretch of the arrays to itself first; the rest fill the gaps.
FEW = 6


@dataclass
class DoubleArray:
    """State ``s`` has the child ``base[s] + symbol`` if ``check`` there is ``s``. State 0 is the root.

    Symbols are digits: a sequence member below ``radix ** digits`` takes ``digits`` steps, so no node has many children.
    """

    base: np.ndarray
    check: np.ndarray
    ends: np.ndarray
    radix_bits: int
    digits: int

    def step(self, states: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``states`` have the child ``members``, and those children."""
        here = np.flatnonzero(members != ABSENT)
        states = states[here]
        for k in reversed(range(self.digits)):
            to = self.base[states] + ((members[here] >> (k * self.radix_bits)) & ((1 << self.radix_bits) - 1))
            found = self.check[to] == states
            here, states = here[found], to[found]
        return here, states

    def sequences(self, states: np.ndarray, longest: int) -> np.ndarray:
        """The sequences that lead to ``states``, padded with ``ABSENT`` at their ends."""
        back = np.full((len(states), longest), ABSENT, dtype=np.int64)
        length = np.zeros(len(states), dtype=np.int64)
        states = states.copy()
        for _ in range(longest):
            inner = np.flatnonzero(states)
            member = np.zeros(len(inner), dtype=np.int64)
            for k in range(self.digits):
                before = self.check[states[inner]]
                member |= (states[inner] - self.base[before]).astype(np.int64) << (k * self.radix_bits)
                states[inner] = before
            back[inner, longest - 1 - length[inner]] = member
            length[inner] += 1
        columns = np.arange(longest) + (longest - length)[:, None]
        return np.where(columns < longest, np.take_along_axis(back, np.minimum(columns, longest - 1), axis=1), ABSENT)


def _free_bases(parent: np.ndarray, symbol: np.ndarray, radix: int) -> np.ndarray:
    """A base for each parent so that no two children share a place; ``parent`` is sorted and counts from 0."""
    counts = np.bincount(parent)
    first = np.cumsum(counts) - counts
    bases = np.zeros(len(counts), dtype=np.int32)
    many = np.flatnonzero(counts > FEW)
    bases[many] = 1 + np.arange(len(many)) * radix
    used = np.zeros((len(many) + 3) * radix + len(parent) * 5 // 4, dtype=bool)
    used[0] = True
    used[(bases[parent] + symbol)[counts[parent] > FEW]] = True
    rng = np.random.default_rng(3)
    for size in range(FEW, 0, -1):
        left = np.flatnonzero(counts == size)
        while len(left):
            free = np.flatnonzero(~used[radix : len(used) - radix]) + radix
            if len(free) < len(left) * min(size, 2):
                used = np.concatenate([used, np.zeros(len(used) // 2 + radix, dtype=bool)])
                continue
            if size == 1:
                # An only child fits anywhere.
                bases[left] = free[: len(left)] - symbol[first[left]]
                break
            # Try free places for the first child; a node moves in if all its places are free and nobody else's.
            children = symbol[first[left][:, None] + np.arange(size)].astype(np.int32)
            start = free[rng.integers(len(free), size=len(left))].astype(np.int32) - children[:, 0]
            places = start[:, None] + children
            good = ~used[places].any(axis=1)
            order = np.flatnonzero(good)
            _, at, times = np.unique(places[order], return_inverse=True, return_counts=True)
            order = order[(times[at].reshape(-1, size) == 1).all(axis=1)]
            bases[left[order]] = start[order]
            used[places[order]] = True
            left = np.delete(left, order)
    return bases


def build(sequences: np.ndarray, members: int) -> DoubleArray:
    """A trie of the rows of ``sequences`` (numbers below ``members``, padded with ``ABSENT``)."""
    digits = 3
    radix_bits = max(1, -(-max(members - 1, 1).bit_length() // digits))
    rows = sequences[np.lexsort(sequences.T[::-1])].astype(np.int32)
    # Every member takes ``digits`` steps, the highest digit first.
    steps = np.stack([(rows >> (k * radix_bits)) & ((1 << radix_bits) - 1) for k in reversed(range(digits))], axis=2).reshape(len(rows), -1).astype(np.uint16)
    there = np.repeat(rows != ABSENT, digits, axis=1)
    new = np.ones_like(there)
    new[1:] = np.logical_or.accumulate((steps[1:] != steps[:-1]) | (there[1:] != there[:-1]), axis=1)
    new &= there
    # Nodes are numbered level by level, the root first.
    sizes = new.sum(axis=0)
    number = np.zeros((len(rows), steps.shape[1] + 1), dtype=np.int32)
    number[:, 1:] = np.cumsum(new, axis=0, dtype=np.int32) + (np.cumsum(sizes) - sizes)
    before = number[:, :-1]
    parent, symbol = before.T[new.T], steps.T[new.T]
    inner, compact = np.unique(parent, return_inverse=True)
    order = np.argsort(compact, kind="stable")
    bases = _free_bases(compact[order], symbol[order], 1 << radix_bits) if len(parent) else np.zeros(0, dtype=np.int64)
    place = np.concatenate([[0], bases[compact] + symbol])
    size = int(place.max()) + (1 << radix_bits) + 1
    base, check = np.zeros(size, dtype=np.int32), np.full(size, ABSENT, dtype=np.int32)
    base[place[inner]] = bases
    check[place[1:]] = place[parent]
    ends = np.zeros(size, dtype=bool)
    last = there.sum(axis=1) - 1
    ends[place[number[np.arange(len(rows)), last + 1]]] = True
    return DoubleArray(base, check, ends, radix_bits, digits)
