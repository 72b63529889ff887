"""Vectorised 64-bit hashes of numbers and of parts of a text."""

from __future__ import annotations

import numpy as np

U64 = np.uint64
GOLDEN, MIX_1, MIX_2 = U64(0x9E3779B97F4A7C15), U64(0xBF58476D1CE4E5B9), U64(0x94D049BB133111EB)
INVERSE = U64(pow(int(GOLDEN), -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective hash of 64-bit numbers."""
    x = (x ^ x >> U64(30)) * MIX_1
    x = (x ^ x >> U64(27)) * MIX_2
    return x ^ x >> U64(31)


class Powers:
    """Powers of GOLDEN and of its inverse, as far as the longest text needs."""

    up = down = np.ones(1, U64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << n.bit_length()
            cls.up = np.cumprod(np.r_[U64(1), np.full(size - 1, GOLDEN)], dtype=U64)
            cls.down = np.cumprod(np.r_[U64(1), np.full(size - 1, INVERSE)], dtype=U64)
        return cls.up, cls.down


def substring_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``data[start:end]`` for each pair, from differences of running sums of bytes times powers."""
    up, down = Powers.to(len(data) + 1)
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum((data.astype(U64) + U64(1)) * up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(U64))
