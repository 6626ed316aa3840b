"""An index over a cell's category codes that prunes most pairs before computing distances.

A point's code is its values on the indicator axes, where all points are 0 or 1. Every indicator
on which two codes differ adds exactly 1 to their squared distance, so nearby points agree on
nearly all of their one-hot blocks. A trie of the codes partitions a cell into small leaves, whose
points share far more indicator values than the cell as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAF_ROWS = 64


def detect_indicator_axes(*matrices: np.ndarray) -> np.ndarray:
    """Return a mask of the axes that are 0 or 1 in every row of every matrix."""
    return np.all(
        [((matrix == 0) | (matrix == 1)).all(axis=0) for matrix in matrices], axis=0
    )


@dataclass(frozen=True)
class CodeIndex:
    """A trie index: `order` sorts points by code; leaf `i` spans `bounds[i]` to `bounds[i + 1]`.

    `always` marks the indicators set in all of a leaf's points, and `never` those set in none.
    """

    order: np.ndarray
    bounds: np.ndarray
    always: np.ndarray
    never: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray) -> CodeIndex:
        """Index a boolean matrix. A leaf has at most `LEAF_ROWS` rows or one distinct code."""
        by_frequency = codes[:, np.argsort(-codes.sum(axis=0), kind="stable")]
        order = np.lexsort(
            [np.arange(len(codes)), *np.packbits(by_frequency, axis=1).T[::-1]]
        )
        paths = by_frequency[order]
        common_prefix_lengths = (
            (paths[1:] == paths[:-1]).cumprod(axis=1, dtype=bool).sum(axis=1)
        )
        starts, stack = [], [(0, len(codes))]
        while stack:
            start, stop = stack.pop()
            prefix_lengths = common_prefix_lengths[start : stop - 1]
            if stop - start > LEAF_ROWS and prefix_lengths.min() < codes.shape[1]:
                split = start + 1 + prefix_lengths.argmin()
                stack += [(split, stop), (start, split)]
            else:
                starts.append(start)
        always, never = (
            np.logical_and.reduceat(mask[order], starts) for mask in (codes, ~codes)
        )
        return cls(order, np.array([*starts, len(codes)]), always, never)

    def gaps(self, codes: np.ndarray) -> np.ndarray:
        """Count, per leaf and code, the indicators where the code differs from all leaf points."""
        always = self.always.astype(np.float32)
        never = self.never.astype(np.float32)
        return (never - always) @ codes.T + always.sum(axis=1, keepdims=True)
