"""Where the characters of a UTF-8 text begin, as a piecewise-linear rank index.

Byte offsets of characters grow almost in a straight line with their number. The index
keeps a few line segments, each within a fixed error of all its offsets, and that
error for every character in one byte. So a lookup is a prediction and an exact correction.
"""

from __future__ import annotations

import numpy as np

MAX_ERROR = 127  # what a signed byte holds
FIRST_TRY = 256


class RankIndex:
    """Exact byte offsets of character boundaries; the last boundary is the end of the text."""

    def __init__(self, text: bytes):
        data = np.frombuffer(text, np.uint8)
        self.length = len(text)
        self.n = len(text) if text.isascii() else int(np.count_nonzero((data & 0xC0) != 0x80))
        if self.n == self.length:  # one byte for each character: one segment without errors
            self.firsts, self.offsets, self.slopes, self.residuals = np.zeros(1, int), np.zeros(1, int), np.ones(1), None
            return
        bounds = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(text))
        firsts, slopes = [], []
        self.residuals = np.empty(len(bounds), np.int8)
        start, size = 0, FIRST_TRY
        while start < len(bounds):
            slope, errors = fit_line(bounds[start : start + size])
            while errors is None:  # a shorter piece always fits in the end: neighbours are at most 4 bytes apart
                size //= 2
                slope, errors = fit_line(bounds[start : start + size])
            while start + size < len(bounds):
                longer = fit_line(bounds[start : start + 2 * size])
                if longer[1] is None:
                    break
                size, (slope, errors) = 2 * size, longer
            firsts.append(start)
            slopes.append(slope)
            self.residuals[start : start + len(errors)] = errors
            start += len(errors)
        self.firsts, self.slopes = np.array(firsts), np.array(slopes)
        self.offsets = bounds[self.firsts]

    def offset(self, rank: int) -> int:
        """The byte at which character number ``rank`` begins."""
        segment = int(np.searchsorted(self.firsts, rank, side="right")) - 1
        predicted = int(self.offsets[segment]) + predict(self.slopes[segment], rank - int(self.firsts[segment]))
        return int(predicted) + (0 if self.residuals is None else int(self.residuals[rank]))


def predict(slope: float, steps: np.ndarray | int) -> np.ndarray:
    return np.floor(slope * steps + 0.5).astype(np.int64)


def fit_line(bounds: np.ndarray) -> tuple[float, np.ndarray | None]:
    """The line through the first and last offset, and how far each is from it; None when one is too far."""
    slope = float(bounds[-1] - bounds[0]) / max(1, len(bounds) - 1)
    errors = bounds - bounds[0] - predict(slope, np.arange(len(bounds)))
    return slope, errors if np.abs(errors).max() <= MAX_ERROR else None
