"""Small helpers on numpy arrays."""

from __future__ import annotations

import numpy as np


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers in these ranges, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def before(sizes: np.ndarray) -> np.ndarray:
    """Running totals from 0: where each of consecutive ranges begins, and the end."""
    return np.concatenate([[0], np.cumsum(sizes)])
