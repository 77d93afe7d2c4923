"""Suffix array construction by grouping suffixes on their Lyndon prefixes.

Implements the non-recursive algorithm from Baier, "Linear-time suffix sorting" (CPM 2016),
vectorised with numpy: all groups that start with the same byte are processed together.
"""

from itertools import pairwise

import numpy as np

from sluiceway.llm.arrays import Ragged, lengths_to_offsets, run_offsets

# Bit width of each of the three fields packed into a sort key.
_BITS = 21
MAX_SYMBOLS = (1 << _BITS) - 1


def build_suffix_array(texts: Ragged) -> np.ndarray:
    """Return the positions in ``texts.values``, sorted by suffix.

    Each suffix stops at the end of its text, and ties are broken by text order. The number of bytes
    plus the number of texts must be less than ``MAX_SYMBOLS``.
    """
    if len(texts.values) + len(texts) >= MAX_SYMBOLS:
        raise ValueError(f"a suffix array holds fewer than {MAX_SYMBOLS} symbols")
    symbols = np.insert(texts.values.astype(np.uint16) + 1, texts.offsets, 0)
    groups = _SuffixGroups(symbols)
    for bucket in reversed(groups.blocks):
        groups.grow_lyndon_prefixes(bucket)
    for bucket in groups.blocks:
        groups.order_within_groups(bucket)
    order = np.empty(len(texts.values), np.int64)
    order[groups.group[symbols > 0] - len(texts.offsets)] = np.arange(len(order))
    return order


class _SuffixGroups:
    """Groups of suffixes, each occupying a contiguous range of the suffix array.

    ``group[i]`` is the start of the range containing suffix ``i``, and ``top[group[i]]`` is its
    exclusive end. All members of a group share a prefix, which for suffix ``i`` ends at ``end[i]``.
    ``previous[i]`` points to the nearest suffix on the left that is not yet known to be greater.
    Symbol 0 is the text separator; each occurrence forms its own group.
    """

    def __init__(self, symbols: np.ndarray):
        sorted_positions = np.argsort(symbols, kind="stable")
        bucket_offsets = lengths_to_offsets(np.bincount(symbols))
        self.symbols = symbols
        self.blocks = [
            sorted_positions[start:end]
            for start, end in pairwise(bucket_offsets[1:])
            if end > start
        ]
        self.group = bucket_offsets[symbols]
        self.group[sorted_positions[: bucket_offsets[1]]] = np.arange(bucket_offsets[1])
        self.top = np.arange(1, len(symbols) + 1)
        boundaries = np.unique(bucket_offsets[1:])
        self.top[boundaries[:-1]] = boundaries[1:]
        self.end = np.minimum(np.arange(1, len(symbols) + 1), len(symbols) - 1)
        self.previous = np.arange(-1, len(symbols) - 1)

    def grow_lyndon_prefixes(self, bucket: np.ndarray) -> None:
        """Extend the Lyndon prefixes of one first-byte bucket. Call in descending byte order.

        A Lyndon word followed by a greater one is a longer Lyndon word. The bucket's prefixes are
        therefore merged with each other, then appended to those of their previous smaller suffixes.
        """
        group, end = self.group, self.end
        active = bucket
        while True:
            rank_diff = group[end[active]] - group[active]
            if not (rank_diff > 0).any():
                break
            self._extend(active[rank_diff > 0])
            active = active[rank_diff >= 0]
        symbol = self.symbols[bucket[0]]
        prev_smaller = self.previous[bucket]
        prev_smaller = prev_smaller[self.symbols[prev_smaller] < symbol]
        while len(prev_smaller):
            self._extend(prev_smaller)
            next_suffixes = end[prev_smaller]
            self.previous[next_suffixes] = prev_smaller
            prev_smaller = prev_smaller[self.symbols[next_suffixes] == symbol]

    def order_within_groups(self, bucket: np.ndarray) -> None:
        """Assign final ranks to the suffixes of one first-byte bucket. Call in ascending byte order.

        The suffix after a longest Lyndon prefix is smaller, so it is usually ranked already.
        """
        while len(
            bucket := bucket[self.top[self.group[bucket]] > self.group[bucket] + 1]
        ):
            self._extend(bucket)

    def _extend(self, members: np.ndarray) -> None:
        """Extend each member's prefix with the prefix that follows it.

        Members move to the end of their group's range, where they form new groups ordered by the
        appended prefix.
        """
        rank_pairs = self.group[members] << _BITS | self.group[self.end[members]]
        sort_keys = np.sort(rank_pairs << _BITS | members)
        members = sort_keys & MAX_SYMBOLS
        rank_pairs = sort_keys >> _BITS
        new_offsets = run_offsets(rank_pairs)
        sizes = np.diff(new_offsets)
        old_groups = rank_pairs[new_offsets[:-1]] >> _BITS
        old_offsets = run_offsets(old_groups)
        new_groups = (
            self.top[old_groups]
            + new_offsets[:-1]
            - np.repeat(new_offsets[old_offsets[1:]], np.diff(old_offsets))
        )
        self.top[old_groups[old_offsets[:-1]]] = new_groups[old_offsets[:-1]]
        self.top[new_groups] = new_groups + sizes
        self.group[members] = np.repeat(new_groups, sizes)
        self.end[members] = self.end[self.end[members]]
