"""A double-array trie of phrases that counts their occurrences in many texts at once.

The words of the phrases are numbered, and a word enters the trie as three digits of eight bits. State
``s`` goes on with digit ``d`` to ``base[s] + d``, if ``check`` there says that ``s`` is its parent.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

SHIFTS = (16, 8, 0)
DIGITS = 256


def displaced(parent: np.ndarray, digit: np.ndarray, n_nodes: int) -> tuple[np.ndarray, int]:
    """A base for each node, so that ``base[parent] + digit`` is a slot of its own for every edge, and the number of slots.

    Edges of one parent are neighbours. Nodes with many children look for room first, all of a class at
    once at random places. When that finds little, the table grows. Single children take what is left.
    """
    children = np.bincount(parent, minlength=n_nodes)
    base, rng = np.zeros(n_nodes, np.int32), np.random.default_rng(0)
    free = np.ones(len(parent) + 2 * DIGITS, bool)
    free[0] = False
    for most in (256, 128, 64, 32, 16, 8, 4, 2):
        n = children[parent]
        left = np.flatnonzero((n <= most) & (n > most // 2) & (n > 1))
        first, rounds = 0, 0
        while len(left):
            starts = np.flatnonzero(np.diff(parent[left], prepend=-1))
            counts = np.diff(np.append(starts, len(left)))
            if rounds % 20 == 19:
                first = len(free) - DIGITS
                free = np.append(free, np.ones(2 * len(left) + DIGITS, bool))
            places = rng.integers(first, len(free) - DIGITS, len(starts), np.int32)
            slots = np.repeat(places, counts) + digit[left]
            claimed = np.empty(len(free), np.int32)
            claimed[slots] = np.arange(len(left))
            fits = np.logical_and.reduceat(free[slots] & (claimed[slots] == np.arange(len(left))), starts)
            base[parent[left[starts[fits]]]] = places[fits]
            won = np.repeat(fits, counts)
            free[slots[won]] = False
            left, rounds = left[~won], rounds + 1
    single = np.flatnonzero(children[parent] == 1)
    if (lack := len(single) - free[DIGITS:].sum()) > 0:
        free = np.append(free, np.ones(lack, bool))
    base[parent[single]] = np.flatnonzero(free[DIGITS:])[:len(single)] + DIGITS - digit[single]
    return base, len(free) + DIGITS


class PhraseTrie:
    """Phrases given as rows of word hashes, with zeros after their end."""

    def __init__(self, phrases: np.ndarray):
        vocabulary = np.unique(phrases[phrases != 0])
        self.vocabulary = pd.Index(vocabulary)
        if len(self.vocabulary) >= 1 << 24:
            raise ValueError("too many different words for one trie")
        ids = np.where(phrases != 0, np.searchsorted(vocabulary, phrases), -1).astype(np.int32)
        order = np.lexsort(ids.T[::-1])
        ids = ids[order]
        node, n_nodes, edges = np.zeros(len(ids), np.int32), 1, []
        for word in ids.T:
            rows = np.flatnonzero(word >= 0)
            for shift in SHIFTS:
                digit = word[rows] >> shift & DIGITS - 1
                new = np.ones(len(rows), bool)
                new[1:] = (np.diff(node[rows]) != 0) | (np.diff(digit) != 0)
                edges.append((node[rows[new]], digit[new]))
                node[rows] = n_nodes - 1 + np.cumsum(new)
                n_nodes += int(new.sum())
        parent, digit = (np.concatenate(x) for x in zip(*edges))
        base, size = displaced(parent, digit, n_nodes)
        # Nodes are numbered as their edges are, after the root, so each one's state is the slot of its edge.
        state = np.append(0, base[parent] + digit)
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.base[state], self.check[state[1:]] = base, state[parent]
        self.phrase = np.full(size, -1, np.int32)
        self.phrase[state[node]] = order
        self.n_phrases, self.width = len(ids), ids.shape[1]

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word, -1 for words that no phrase has."""
        return self.vocabulary.get_indexer(hashes).astype(np.int32)

    def count(self, words: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        """How often each phrase occurs in a row of word numbers; -1 ends every phrase.

        A state starts at each word, or only at the places ``at``. All states advance together, and those without a way
        on are dropped.
        """
        words = np.append(words, np.full(self.width, -1, np.int32))
        at, counts = np.flatnonzero(words >= 0) if at is None else at, np.zeros(self.n_phrases, np.int64)
        state = np.zeros(len(at), np.int32)
        for k in range(self.width):
            on = words[at + k] >= 0
            at, state = at[on], state[on]
            for shift in SHIFTS:
                after = self.base[state] + (words[at + k] >> shift & DIGITS - 1)
                on = self.check[after] == state
                at, state = at[on], after[on]
            found = self.phrase[state]
            counts += np.bincount(found[found >= 0], minlength=self.n_phrases)
        return counts
