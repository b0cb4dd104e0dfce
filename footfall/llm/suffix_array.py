"""Non-recursive suffix array construction by grouping (GSACA; Baier, 2016).

A suffix's Lyndon prefix extends to the next smaller suffix. Phase one sorts the suffixes into groups
with equal Lyndon prefixes, and phase two sorts within each group. A text's groups must be processed
sequentially, so the work is vectorised across texts: each NumPy step processes one group per text.
"""

from typing import NamedTuple

import numpy as np

from footfall.llm.arrays import changes, concat_ranges, find_runs

_NO_GROUP = -1


class _Step(NamedTuple):
    """One finalised group per text. Its members form chains in which each prefix ends where the next begins."""

    groups: np.ndarray
    members: np.ndarray
    chain_lengths: np.ndarray
    after_chains: np.ndarray


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of each ``data[offsets[i]:offsets[i + 1]]``, as indices into ``data``."""
    text_ids = np.arange(len(offsets) - 1, dtype=np.int32).repeat(np.diff(offsets))
    # A sentinel smaller than any suffix precedes and follows each text. Positions include the sentinels.
    positions = np.arange(1, len(data) + 1, dtype=np.int32) + text_ids
    grouping = _Grouping(len(data) + len(offsets))
    first_bytes = text_ids.astype(np.int64) << 8 | data
    order = first_bytes.argsort(kind="stable")
    grouping.found(positions[order], first_bytes[order], np.arange(len(data)))
    del first_bytes, order

    slots = _order_groups(grouping, _group_by_lyndon_prefix(grouping, offsets))
    suffix_arrays = np.empty(len(data), np.int32)
    suffix_arrays[slots[positions]] = np.arange(len(data), dtype=np.int32)
    return suffix_arrays


class _Grouping:
    """An ordered partition of the suffixes. A group is a range of suffix array slots, identified by its first slot."""

    def __init__(self, n_positions: int):
        self.group_of = np.full(n_positions, _NO_GROUP, np.int32)
        self.size, self.ending_at, self._listed_at, self._n_listed = np.zeros(
            (4, n_positions), np.int32
        )
        # Each group's initial members, some of which may have moved since. There are fewer moves than suffixes.
        self._lists = np.empty(2 * n_positions, np.int32)
        self._used = 0

    def found(self, members: np.ndarray, keys: np.ndarray, slots: np.ndarray) -> None:
        """Assign ``members`` to ``slots``, creating a group for each run of equal ``keys``."""
        run_starts, sizes = find_runs(changes(keys))
        groups = slots[run_starts]
        self.group_of[members] = groups.repeat(sizes)
        self.size[groups] = self._n_listed[groups] = sizes
        self.ending_at[groups + sizes] = groups
        self._listed_at[groups] = self._used + run_starts
        self._lists[self._used : self._used + len(members)] = members
        self._used += len(members)

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the positions of each group's current members, in ascending order."""
        n_listed = self._n_listed[groups]
        candidates = self._lists[concat_ranges(self._listed_at[groups], n_listed)]
        return candidates[self.group_of[candidates] == groups.repeat(n_listed)]

    def promote(self, suffixes: np.ndarray, repeat_counts: np.ndarray) -> None:
        """Split suffixes into new groups directly after their old groups, ordered by ascending ``repeat_counts``."""
        keys = self.group_of[suffixes].astype(np.int64) << 32 | repeat_counts
        order = keys.argsort(kind="stable")
        keys = keys[order]
        run_starts, n_moved = find_runs(changes(keys >> 32))
        old_groups = keys[run_starts] >> 32
        self.size[old_groups] = n_remaining = self.size[old_groups] - n_moved
        self.ending_at[(old_groups + n_remaining)[n_remaining > 0]] = old_groups[
            n_remaining > 0
        ]
        self.found(
            suffixes[order], keys, concat_ranges(old_groups + n_remaining, n_moved)
        )


def _group_by_lyndon_prefix(grouping: _Grouping, offsets: np.ndarray) -> list[_Step]:
    """Process each text's groups in descending order, so a group's Lyndon prefix is complete when it is reached.

    Unprocessed suffixes form a linked list, so a chain's left neighbour is its previous smaller
    suffix. The chain is appended to that suffix's prefix, which ranks it above the rest of its group.
    """
    previous_smaller = np.arange(-1, len(grouping.group_of) - 1, dtype=np.int32)
    next_smaller = previous_smaller + 2
    lower_bounds = offsets[:-1]
    upper_bounds = offsets[1:]
    steps = []
    while (is_active := upper_bounds > lower_bounds).any():
        lower_bounds = lower_bounds[is_active]
        upper_bounds = grouping.ending_at[upper_bounds[is_active]]
        members = grouping.members(upper_bounds)
        neighbours = previous_smaller[members]
        heads, lengths = find_runs(
            np.concatenate(([True], neighbours[1:] != members[:-1]))
        )
        predecessors = neighbours[heads]
        successors = next_smaller[members[heads + lengths - 1]]
        next_smaller[predecessors], previous_smaller[successors] = (
            successors,
            predecessors,
        )
        is_suffix = grouping.group_of[predecessors] != _NO_GROUP
        grouping.promote(predecessors[is_suffix], lengths[is_suffix])
        steps.append(_Step(upper_bounds, members, lengths.astype(np.int32), successors))
    return steps


def _order_groups(grouping: _Grouping, steps: list[_Step]) -> np.ndarray:
    """Return the suffix array slot of every position, processing the groups in ascending order.

    Each member consists of repetitions of its group's prefix, followed by a suffix from a lower group
    whose slot is already known. Members are sorted by ascending repeat count, with ties broken by that slot.
    """
    slots = np.full(len(grouping.group_of), -1, np.int32)
    for groups, members, lengths, successors in reversed(steps):
        repeat_counts = lengths.cumsum().repeat(lengths) - np.arange(len(members))
        keys = (grouping.group_of[members] + repeat_counts) << 32 | (
            slots[successors] + 1
        ).repeat(lengths)
        slots[members[keys.argsort()]] = concat_ranges(groups, grouping.size[groups])
    return slots
