"""Linear-time, non-recursive suffix array construction with GSACA (Baier, 2016).

A suffix's Lyndon prefix extends to the next smaller suffix. Phase one sorts the suffixes into groups with
equal Lyndon prefixes: it processes the groups in descending order and appends each member's prefix to
that of its previous smaller suffix, which moves up into a new group. Phase two scans the suffixes in
ascending order and follows the previous-smaller-suffix pointers to induce the order within each group.

Both phases are sequential within a text, so the implementation is vectorized across many short texts:
each array operation advances all of them by one step.
"""

import numpy as np

from stationcast.llm.arrays import lengths_to_offsets, runs, spread


def _group_by_lyndon_prefix(
    symbols: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's group ID (the group's first slot) and its previous smaller suffix."""
    n = len(symbols)
    # Member lists are written once, when a group is created; stale entries are skipped on read.
    member_buffer = np.empty(2 * n, np.int32)
    n_buffered = n
    group_ids, group_size, slot_to_group, list_start, list_length = np.empty(
        (5, n), np.int32
    )

    def create_groups(
        offset: int, slots: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Split the positions buffered from ``offset`` onward into groups at ``starts``, occupying ``slots``."""
        new_ids = slots[starts]
        group_size[new_ids], list_start[new_ids], list_length[new_ids] = (
            lengths,
            offset + starts,
            lengths,
        )
        slot_to_group[slots] = group_ids[
            member_buffer[offset : offset + len(slots)]
        ] = np.repeat(new_ids, lengths)

    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        member_buffer[start:end] = start + np.argsort(symbols[start:end], kind="stable")
    create_groups(0, np.arange(n, dtype=np.int32), *runs(symbols[member_buffer[:n]]))

    # Positions in unprocessed groups form a doubly linked list; their prefixes partition the text.
    prev_pos = np.arange(-1, n, dtype=np.int32)
    next_pos = np.arange(1, n + 1, dtype=np.int32)
    cursor, lower_bound = bounds[1:], bounds[:-1] + 1
    while len(cursor):
        cursor = slot_to_group[cursor - 1].astype(np.int64)
        lengths = list_length[cursor]
        members = member_buffer[spread(list_start[cursor], lengths)].astype(np.int64)
        members = members[group_ids[members] == np.repeat(cursor, lengths)]

        # A run of consecutive members shares the previous smaller suffix of its first member.
        predecessors = prev_pos[members].astype(np.int64)
        run_starts = np.flatnonzero(np.append(True, predecessors[1:] != members[:-1]))
        child_counts = np.diff(run_starts, append=len(members))
        parents = predecessors[run_starts]
        prev_pos[members] = np.repeat(parents, child_counts)
        next_pos[parents] = successors = next_pos[
            members[run_starts + child_counts - 1]
        ]
        prev_pos[successors] = parents

        # Move parents into new groups at the upper end of their old ones, in ascending order of child count.
        old_groups = group_ids[parents].astype(np.int64)
        order = np.argsort(old_groups * n + child_counts, kind="stable")
        old_groups = old_groups[order]
        child_counts = child_counts[order]
        starts, lengths = runs(old_groups)
        group_size[old_groups[starts]] -= lengths.astype(np.int32)
        slots = spread(old_groups[starts] + group_size[old_groups[starts]], lengths)
        member_buffer[n_buffered : n_buffered + len(parents)] = parents[order]
        create_groups(n_buffered, slots, *runs(old_groups, child_counts))
        n_buffered += len(parents)

        is_active = cursor > lower_bound
        cursor = cursor[is_active]
        lower_bound = lower_bound[is_active]
    return group_ids, prev_pos


def _induce_suffix_order(
    group_ids: np.ndarray, prev_smaller: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Place each suffix in its group's next free slot when the scan reaches the suffix after its Lyndon prefix."""
    n = len(group_ids)
    order = np.empty(n + 1, np.int32)
    next_slot = np.arange(n, dtype=np.int32)
    is_placed = np.zeros(n, bool)
    cursor, end = bounds[:-1].copy(), bounds[1:]
    order[cursor], is_placed[cursor] = cursor, True
    candidate = end - 1
    while len(cursor):
        is_done = is_placed[candidate]
        to_place = np.flatnonzero(~is_done)
        to_advance = np.flatnonzero(is_done)

        position = candidate[to_place]
        group = group_ids[position].astype(np.int64)
        slot = next_slot[group]
        order[slot], next_slot[group], is_placed[position] = position, slot + 1, True
        candidate[to_place] = prev_smaller[position]

        cursor[to_advance] += 1
        candidate[to_advance] = order[cursor[to_advance]] - 1
        if not (is_active := cursor < end).all():
            cursor = cursor[is_active]
            end = end[is_active]
            candidate = candidate[is_active]
    return order[:n]


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the texts ``data[offsets[i]:offsets[i + 1]]``, as indices into ``data``."""
    lengths = np.diff(np.unique(offsets))
    if not len(lengths):
        return np.zeros(0, np.int32)
    # A minimal sentinel before each text ends its pointer chains and terminates the preceding text.
    symbols = np.insert(data.astype(np.int16), lengths_to_offsets(lengths)[:-1], -1)
    bounds = lengths_to_offsets(lengths + 1)
    order = _induce_suffix_order(*_group_by_lyndon_prefix(symbols, bounds), bounds)
    return np.delete(order, bounds[:-1]) - np.repeat(
        np.arange(1, len(bounds), dtype=np.int32), lengths
    )
