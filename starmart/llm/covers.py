"""Difference covers: small sets of residues whose differences cover all values modulo a period.

Any two positions can be shifted by the same amount so that both are in the cover.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# A minimum difference cover for each period (Colbourn and Ling, "Quorums from difference covers").
RESIDUES = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    64: (0, 1, 2, 5, 14, 16, 34, 42, 59),
}


@dataclass(frozen=True)
class DifferenceCover:
    period: int

    @classmethod
    def within(cls, max_period: int) -> DifferenceCover:
        """Return the sparsest known cover whose period is at most `max_period`."""
        return cls(max(period for period in RESIDUES if period <= max_period))

    @property
    def size(self) -> int:
        return len(RESIDUES[self.period])

    def holds(self, positions: np.ndarray) -> np.ndarray:
        return np.isin(np.arange(self.period), RESIDUES[self.period])[
            positions % self.period
        ]

    def shifts(self) -> np.ndarray:
        """Return, for each pair of residues, the smallest shift that moves both into the cover."""
        residues = np.arange(self.period)
        in_cover = self.holds(residues[:, None] + residues)
        return (in_cover[:, None, :] & in_cover[None, :, :]).argmax(axis=2)
