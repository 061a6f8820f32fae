"""A searchable index of delimited words that finds each word's neighbours by one edit.

Every suffix of every word has a rank, and all suffixes that begin alike have ranks in a row. A search
reads its word from the end: each letter narrows the interval of ranks (the backward step of an FM-index).
The second half of a word must match as it is; in the first half one letter may differ or be left out.
The same index over reversed words takes the other half, so that each neighbour is found once.
"""

from __future__ import annotations

import numpy as np

#: Words searched at once, which bounds the memory for their open branches.
SEARCH_SLICE = 8192


def _runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of these sizes: the run of each element and its place in the run."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return run, np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class WordIndex:
    """Index of ``words``, each a run ``letters[ends[i]:ends[i + 1]]`` of positive numbers.

    Words are searched group by group, so they must come in order of their group.
    """

    def __init__(self, letters: np.ndarray, ends: np.ndarray):
        words, sizes = len(ends) - 1, np.diff(ends)
        self.size = size = len(letters) + words
        text = np.zeros(size, np.int64)
        self.starts = ends[:-1] + np.arange(words)
        word, at = _runs(sizes)
        text[self.starts[word] + at] = letters
        # A word's end ranks by the word's place, so no two suffixes are equal and none is read beyond its end.
        rank = text + words - 1
        rank[self.starts + sizes] = np.arange(words)
        reach = 1
        while True:
            later = np.zeros(size, np.int64)
            later[:-reach or None] = rank[reach:]
            later[text == 0] = 0
            value = rank * (size + int(rank.max()) + 1) + later
            order = np.argsort(value, kind="stable")
            new = np.empty(size, np.int64)
            new[order] = np.cumsum(np.r_[0, value[order][1:] != value[order][:-1]])
            rank, reach = new, reach * 2
            if new[order[-1]] == size - 1:
                break
        self.order = order
        self.before = text[order - 1]  # the letter before each suffix, by rank
        self.before[order == 0] = 0
        rows = np.argsort(self.before, kind="stable")
        self.rows = rows
        self.steps = self.before[rows] * (size + 1) + rows
        self.word_at = np.full(size, -1)
        self.word_at[self.starts] = np.arange(words)

    def step(self, letter: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Where ``rank`` moves when the letter is put before the suffixes read so far."""
        return np.searchsorted(self.steps, letter * (self.size + 1) + rank)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The different letters before each interval: first place and number by interval, and each one's new interval.

        Intervals are equal or apart, so each suffix is looked at once, however many searches share it.
        """
        pairs, which = np.unique(low * (self.size + 1) + high, return_inverse=True)
        low, high = np.divmod(pairs, self.size + 1)
        run, at = _runs(high - low)
        wide = int(self.before.max(initial=0)) + 1
        found = np.unique(run * wide + self.before[low[run] + at])
        run, letter = np.divmod(found, wide)
        run, letter = run[letter > 0], letter[letter > 0]
        first = np.searchsorted(run, np.arange(len(pairs) + 1))
        moved = np.stack([letter, self.step(letter, low[run]), self.step(letter, high[run])])
        return first[which], np.diff(first)[which], moved, which


def neighbours(
    index: WordIndex, letters: np.ndarray, ends: np.ndarray, low: np.ndarray, high: np.ndarray, exact: np.ndarray,
    forward: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a searched word and an indexed one that lacks one of its letters or has a smaller one in its place.

    The last ``exact`` letters must match; the edit lies before them. ``low`` and ``high`` bound the words of
    the search's group. Of equal letters in a row the first counts as the missing one; ``forward`` says whether
    words are written forwards here.
    """
    found = [
        _search(index, letters, ends[at : at + SEARCH_SLICE + 1], *(a[at : at + SEARCH_SLICE] for a in (low, high, exact)), forward, at)
        for at in range(0, len(low), SEARCH_SLICE)
    ]
    return tuple(np.concatenate([f[i] for f in found]) if found else np.zeros(0, int) for i in (0, 1))


def _search(index, letters, ends, low, high, exact, forward, base):
    query, left = np.arange(len(low)), np.diff(ends)  # open searches and the letters each has yet to read
    edited = np.zeros((4, 0), np.int64)  # searches after their edit: word, letters left, low, high
    results = []
    while len(query) or edited.shape[1]:
        # Searches that are through must stand at the beginning of a word.
        word, rest, a, b = edited
        whole = rest == 0
        if whole.any():
            a, b = index.step(np.zeros(whole.sum(), int), a[whole]), index.step(np.zeros(whole.sum(), int), b[whole])
            run, at = _runs(b - a)
            results.append((word[whole][run] + base, index.word_at[index.order[index.rows[a[run] + at]]]))
            word, rest, a, b = edited[:, ~whole]
        letter = letters[ends[word] + rest - 1]
        edited = np.stack([word, rest - 1, index.step(letter, a), index.step(letter, b)])

        size = ends[query + 1] - ends[query]
        letter = letters[ends[query] + left - 1] if len(query) else np.zeros(0, int)
        free = np.flatnonzero(left <= size - exact[query])
        if len(free):
            own, rest, mine = query[free], left[free], letter[free]
            # One letter left out, the first of a row of equal ones.
            beside = rest - 2 if forward else rest
            inside = (beside >= 0) & (beside < size[free])
            same = inside & (letters[ends[own] + np.where(inside, beside, 0)] == mine)
            gone = np.stack([own, rest - 1, low[own], high[own]])[:, ~same]
            # One letter smaller.
            first, count, (other, to_low, to_high), _ = index.letters_before(low[own], high[own])
            run, at = _runs(count)
            at += first[run]
            smaller = other[at] < mine[run]
            run, at = run[smaller], at[smaller]
            edited = np.hstack([edited, gone, np.stack([own[run], rest[run] - 1, to_low[at], to_high[at]])])
        edited = edited[:, edited[2] < edited[3]]

        low, high = low.copy(), high.copy()
        low[query], high[query] = index.step(letter, low[query]), index.step(letter, high[query])
        left = left - 1
        going = (left > 0) & (low[query] < high[query])
        query, left = query[going], left[going]
    if not results:
        return np.zeros(0, int), np.zeros(0, int)
    return np.concatenate([r[0] for r in results]), np.concatenate([r[1] for r in results])
