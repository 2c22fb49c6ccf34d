"""Work done once per distinct word and reused."""

from __future__ import annotations

from collections.abc import Callable

MEMO_WORDS = 300_000


class WordMemo:
    """Results of ``compute`` per distinct word, kept between batches of one Python worker.

    ``compute`` takes a list of distinct words and returns one result for each. A full memo
    keeps what it has, which is where the common words are, so its memory is bounded;
    results never depend on it.
    """

    def __init__(self, compute: Callable[[list[str]], list], limit: int = MEMO_WORDS):
        self._compute, self._limit, self._known = compute, limit, {}

    def results(self, words: list[str]) -> list:
        known = self._known
        new = [word for word in words if word not in known]
        room = self._limit - len(known)
        known.update(zip(new, self._compute(new)))
        found = [known[word] for word in words]
        for word in new[room:]:
            del known[word]
        return found
