"""Joining neighbouring symbols by rank in many pieces at once, on flat arrays."""

from __future__ import annotations

import numpy as np


class PairTable:
    """What each pair of symbols joins to, and its rank; pairs are looked up for whole arrays."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray, joined: np.ndarray, first: np.ndarray):
        """``first`` has the symbol of each of the 256 bytes."""
        self.size = int(joined.max()) + 1
        keys = left.astype(np.int64) * self.size + right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.joined, self.first = keys[order], ranks[order].astype(np.int64), joined, first
        self.never = int(ranks.max()) + 1
        self.of_bytes = self.lookup(np.repeat(first, 256), np.tile(first, 256)).reshape(256, 256)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Each pair's rank, or ``never``."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], self.never)


def merge_pieces(pieces: list[bytes], table: PairTable, every: bool) -> tuple[np.ndarray, np.ndarray]:
    """The symbols that are left of all non-empty pieces, in order, and how many each piece has.

    In each step every piece joins its pair of lowest rank: all its occurrences from the left if
    ``every`` is set, else the first one. Pieces in which no pair joins leave the arrays.
    """
    data = np.frombuffer(b"".join(pieces), np.uint8)
    owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
    symbols = table.first[data]
    ranks = np.full(len(data), table.never)  # of each symbol with the next one of its piece
    ranks[:-1] = np.where(owner[1:] == owner[:-1], table.of_bytes[data[:-1], data[1:]], table.never)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(symbols):
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        lengths = np.diff(np.r_[starts, len(owner)])
        least = np.minimum.reduceat(ranks, starts)
        limit = np.repeat(least, lengths)
        over = limit == table.never
        done.append((owner[over], symbols[over]))
        chosen = np.flatnonzero((ranks == limit) & ~over)
        if not len(chosen):
            break
        if every:  # of overlapping pairs (a a a) every second one joins
            run = np.flatnonzero(np.r_[True, np.diff(chosen) != 1])
            place = np.arange(len(chosen)) - np.repeat(run, np.diff(np.r_[run, len(chosen)]))
            chosen = chosen[place % 2 == 0]
        else:
            chosen = chosen[np.r_[True, np.diff(owner[chosen]) != 0]]
        symbols[chosen] = table.joined[ranks[chosen]]
        kept = ~over
        kept[chosen + 1] = False
        at = np.cumsum(kept)[chosen] - 1
        symbols, owner, ranks = symbols[kept], owner[kept], ranks[kept]
        changed = np.r_[at, at[at > 0] - 1]
        following = np.minimum(changed + 1, len(owner) - 1)
        together = (owner[changed] == owner[following]) & (following > changed)
        ranks[changed] = table.never
        changed, following = changed[together], following[together]
        ranks[changed] = table.lookup(symbols[changed], symbols[following])
    owners = np.concatenate([o for o, _ in done])
    order = np.argsort(owners, kind="stable")
    return np.concatenate([s for _, s in done])[order], np.bincount(owners, minlength=len(pieces))
