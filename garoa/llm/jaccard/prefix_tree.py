"""Find similar pairs within a tile by traversing a prefix tree of its ordered sets.

Sets with a common prefix share a path, so a probe's overlap with that prefix is computed only once.
A subtree is pruned for a probe as soon as the upper bound on its overlap falls below the threshold.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from garoa.llm.arrays import lengths_to_offsets, positions_within_segments

# Longer non-branching paths are split into multiple nodes so that probes can be pruned early.
_ATOMS_PER_NODE = 256


class TileSets:
    """The sets of a tile, with atoms renumbered from 0 in the global order."""

    def __init__(self, tile: pa.Table) -> None:
        def flatten_column(name: str) -> tuple[np.ndarray, np.ndarray]:
            lists = tile[name].combine_chunks()
            return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()

        (atom_ids, lengths), (weights, _) = flatten_column("atoms"), flatten_column(
            "weights"
        )
        distinct_ids, atoms = np.unique(atom_ids, return_inverse=True)
        offsets = lengths_to_offsets(lengths)
        set_idx = np.repeat(np.arange(len(tile)), lengths)

        self.size = tile["size"].to_numpy()
        self.atoms = np.split(atoms, offsets[1:-1])
        self.weight = np.zeros(len(distinct_ids))
        self.weight[atoms] = weights

        homes, prefix_lengths = flatten_column("homes")
        prefix = atoms[
            np.repeat(offsets[:-1], prefix_lengths)
            + positions_within_segments(prefix_lengths)
        ]
        self.at_home = np.zeros(len(distinct_ids), bool)
        self.at_home[prefix[homes == tile["home"][0].as_py()]] = True

        self._holders = np.zeros((len(distinct_ids), (len(tile) + 7) // 8), np.uint8)
        np.add.at(
            self._holders,
            (atoms, set_idx >> 3),
            (0x80 >> (set_idx & 7)).astype(np.uint8),
        )
        self._keys = set_idx * len(distinct_ids) + atoms
        self._weight_before = lengths_to_offsets(weights)
        self._weight_at_end = self._weight_before[offsets[1:]]

    def holding(self, atoms: np.ndarray, set_indices: np.ndarray) -> np.ndarray:
        """Return a membership matrix with one row per atom and one column per set."""
        return np.unpackbits(self._holders[atoms], axis=1).take(set_indices, axis=1)

    def weight_after(self, atom: int, set_indices: np.ndarray) -> np.ndarray:
        """Return each set's remaining weight after ``atom`` in the global order."""
        positions = np.searchsorted(
            self._keys, set_indices * len(self.weight) + atom, side="right"
        )
        return self._weight_at_end[set_indices] - self._weight_before[positions]


class Node(NamedTuple):
    """A run of atoms, the sets that end with it, and pruning bounds for all sets in its subtree."""

    atoms: np.ndarray
    ending: list[int]
    children: list["Node"]
    smallest_size: int
    most_remaining: int


def build_tree(sets: TileSets, set_indices: np.ndarray) -> list[Node]:
    """Build a path-compressed prefix tree of the given sets and return its root nodes."""

    def group_by_atom(group: list[int], depth: int) -> list[list[int]]:
        by_atom = defaultdict(list)
        for set_idx in group:
            if len(sets.atoms[set_idx]) > depth:
                by_atom[sets.atoms[set_idx][depth]].append(set_idx)
        return list(by_atom.values())

    roots: list[Node] = []
    sorted_indices = sorted(
        set_indices.tolist(), key=lambda i: sets.atoms[i].astype(">u4").tobytes()
    )
    stack = [(group, 0, roots) for group in group_by_atom(sorted_indices, 0)]
    while stack:
        group, depth, siblings = stack.pop()
        # The group is sorted, so its common prefix is that of its first and last sets.
        first, last = (
            sets.atoms[group[end]][depth : depth + _ATOMS_PER_NODE] for end in (0, -1)
        )
        is_equal = first[: len(last)] == last[: len(first)]
        atoms = first[: len(is_equal) if is_equal.all() else is_equal.argmin()]
        depth += len(atoms)
        terminal_sets = [
            set_idx for set_idx in group if len(sets.atoms[set_idx]) == depth
        ]
        max_remaining = sets.weight_after(atoms[-1], np.array(group)).max()
        node = Node(atoms, terminal_sets, [], sets.size[group].min(), max_remaining)
        siblings.append(node)
        stack += [
            (branch, depth, node.children) for branch in group_by_atom(group, depth)
        ]
    return roots


def find_similar_sets(
    sets: TileSets, tree: list[Node], probes: np.ndarray, min_percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield indexed sets, each with the probes that meet the Jaccard similarity threshold.

    To avoid duplicates, a pair is reported only in the home partition of its first common atom.
    """

    def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return (100 + min_percent) * overlap >= min_percent * size_sum

    stack = [(node, probes, np.zeros(len(probes))) for node in tree]
    while stack:
        node, candidates, overlap = stack.pop()
        membership = sets.holding(node.atoms, candidates)
        node_overlap = sets.weight[node.atoms] @ membership
        newly_matched = np.flatnonzero((overlap == 0) & (node_overlap > 0))
        overlap = overlap + node_overlap

        max_remaining = np.minimum(
            sets.weight_after(node.atoms[-1], candidates), node.most_remaining
        )
        can_match = meets_threshold(
            overlap + max_remaining, sets.size[candidates] + node.smallest_size
        )
        can_match[newly_matched] &= sets.at_home[
            node.atoms[membership[:, newly_matched].argmax(axis=0)]
        ]
        candidates, overlap = candidates[can_match], overlap[can_match]
        if len(candidates):
            for set_idx in node.ending:
                yield set_idx, candidates[
                    meets_threshold(overlap, sets.size[candidates] + sets.size[set_idx])
                ]
            stack += [(child, candidates, overlap) for child in node.children]


def find_tile_links(tile: pa.Table, min_percent: int) -> pa.Table:
    """Return ``n_links`` and the connected component's ``leader`` for each linked set in a tile.

    A tile pairs two blocks of the same home partition, or one block with itself. Individual pairs
    are not returned: the leaders preserve the same connectivity with only one row per set.
    """
    sets = TileSets(tile)
    copies = tile["copies"].to_numpy()
    block = tile["block"].to_numpy()
    indexed = np.flatnonzero(block == block.min())
    probes = np.flatnonzero(block == block.max())
    n_links = np.zeros(len(tile), np.int64)
    leaders = np.arange(len(tile))

    is_self_join = tile["low_block"][0] == tile["high_block"][0]
    if is_self_join or block.min() < block.max():
        for set_idx, matches in find_similar_sets(
            sets, build_tree(sets, indexed), probes, min_percent
        ):
            matches = matches[matches < set_idx] if is_self_join else matches
            n_links[set_idx] += copies[matches].sum()
            n_links[matches] += copies[set_idx]
            should_merge = np.zeros(len(tile), bool)
            should_merge[leaders[matches]] = True
            leaders[should_merge[leaders]] = leaders[set_idx]

    set_ids = tile["set_id"].to_numpy()
    has_links = n_links > 0
    return pa.table(
        {
            "set_id": set_ids[has_links],
            "leader": set_ids[leaders[has_links]],
            "n_links": n_links[has_links],
        }
    )
