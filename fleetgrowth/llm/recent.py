"""Results by word, worked out once while the word keeps coming."""

from __future__ import annotations

LONGEST_KEPT = 64


class Recent(dict):
    """Looks words up, working out those it does not know; holds at most twice ``limit`` of them.

    When it is full, words that were asked for since the last time it was full
    stay and the others go, so frequent words are never worked out again.
    """

    def __init__(self, limit: int):
        self.limit = limit
        self.older: dict = {}

    def work_out(self, word: str):
        raise NotImplementedError

    def __missing__(self, word: str):
        found = self.older.get(word)
        if found is None:
            found = self.work_out(word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[word] = found
        return found
