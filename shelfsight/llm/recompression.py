"""A run-length grammar of a sequence, and the longest common extensions it answers.

The sequence is compressed again and again.  By turns, every block of one repeated symbol becomes a
symbol, and symbols are dealt into left and right ones and every left one followed by a
right one becomes a symbol.  Equal stretches are compressed equally but for a symbol at either edge, so two
places are compared by climbing while they agree and descending where they first
differ, in as many steps as there are levels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from .words import mix


@dataclass
class Level:
    """Symbols, and how the next level groups them."""

    symbols: np.ndarray
    group: np.ndarray  # of each symbol, the place in the next level
    first: np.ndarray  # of each place in the next level, its first symbol here
    blocks: bool

    @property
    def last(self) -> np.ndarray:
        return np.append(self.first[1:], len(self.symbols)).astype(self.first.dtype)

    def mirrored(self) -> Level:
        return Level(self.symbols[::-1], (len(self.first) - 1 - self.group)[::-1], (len(self.symbols) - self.last)[::-1], self.blocks)


def _joined(symbols: np.ndarray, opens: np.ndarray, known: int, blocks: bool) -> tuple[Level, np.ndarray, int]:
    """Groups symbols where ``opens`` is true, and names groups of several anew: equal groups get equal names."""
    first = np.flatnonzero(opens).astype(np.int32)
    sizes = np.diff(first, append=len(symbols))
    names = symbols[first].copy()
    several = np.flatnonzero(sizes > 1)
    second = sizes[several] if blocks else symbols[first[several] + 1]
    codes, different = pd.factorize(names[several].astype(np.int64) << 32 | second)
    names[several] = known + codes
    return Level(symbols, (np.cumsum(opens) - 1).astype(np.int32), first, blocks), names, known + len(different)


def compress(symbols: np.ndarray) -> list[Level]:
    """Levels from the sequence itself up to one in which no symbol occurs twice.

    ``symbols`` holds integers from 0; its first and its last must each occur once.
    """
    symbols, levels = symbols.astype(np.int32), []
    known = int(symbols.max(initial=0)) + 1
    while len(pd.unique(symbols)) < len(symbols):
        blocks = len(levels) % 2 == 0
        opens = np.ones(len(symbols), bool)
        if blocks:
            opens[1:] = symbols[1:] != symbols[:-1]
        else:
            left = mix(symbols.astype(np.uint64) + np.uint64(len(levels) << 32)) >> np.uint64(63) == 0
            opens[1:] = left[1:] | ~left[:-1]
        level, symbols, known = _joined(symbols, opens, known, blocks)
        levels.append(level)
    return levels


def common_extensions(levels: list[Level], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many symbols from ``one`` on equal those from ``other`` on, for arrays of different places."""
    i, j = one.astype(np.int64), other.astype(np.int64)
    climbing, left_at = np.arange(len(i)), []

    def step(level: Level, who: np.ndarray) -> np.ndarray:
        """Moves past equal symbols; tells which were equal."""
        same = level.symbols[i[who]] == level.symbols[j[who]]
        moved = who[same]
        if level.blocks:
            last = level.last
            length = np.minimum(last[level.group[i[moved]]] - i[moved], last[level.group[j[moved]]] - j[moved])
        else:
            length = 1
        i[moved] += length
        j[moved] += length
        return same

    for level in levels:
        inside = climbing[(level.first[level.group[i[climbing]]] != i[climbing]) | (level.first[level.group[j[climbing]]] != j[climbing])]
        differ = inside[~step(level, inside)]
        # After blocks of unequal length, one place is still inside its block, and the other has left it.
        inside = np.setdiff1d(inside, differ, assume_unique=True)
        uneven = (level.first[level.group[i[inside]]] != i[inside]) | (level.first[level.group[j[inside]]] != j[inside])
        left_at.append(np.concatenate([differ, inside[uneven]]))
        climbing = np.setdiff1d(climbing, left_at[-1], assume_unique=True)
        i[climbing], j[climbing] = level.group[i[climbing]], level.group[j[climbing]]
    # No symbol of the highest level occurs twice, so all that came this far differ there.
    descending = climbing
    for level, joining in zip(reversed(levels), reversed(left_at)):
        i[descending], j[descending] = level.first[i[descending]], level.first[j[descending]]
        step(level, descending)
        descending = np.concatenate([descending, joining])
    return i - one
