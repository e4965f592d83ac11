"""A memo of bounded size for values that Python workers compute again and again."""

from __future__ import annotations

from collections.abc import Callable


class Memo(dict):
    """``memo[key]`` computes a missing value once and keeps it while it is in use.

    Holds at most twice ``limit`` entries: when the current generation is full it becomes the old
    one, and entries of the old generation that are asked for again move to the new one.
    """

    def __init__(self, compute: Callable, limit: int = 200_000):
        super().__init__()
        self.compute, self.limit, self.old = compute, limit, {}

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value
