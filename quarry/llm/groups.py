"""Connected groups within one page of rows, joined many pairs at a time."""

from __future__ import annotations

import numpy as np
import pandas as pd


class Groups:
    """Connected groups of the positions 0 to n - 1, by joining many pairs at a time."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = self.root[a], self.root[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def links_of(groups: Groups, ids: np.ndarray) -> pd.DataFrame:
    """One link from each member of a group to the group's first one."""
    own = np.arange(len(ids))
    linked = groups.root != own
    return pd.DataFrame({"a": ids[linked], "b": ids[groups.root[linked]]})
