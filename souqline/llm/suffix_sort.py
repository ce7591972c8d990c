"""Suffix sorting by induction, with queues that spill to disk.

A suffix that starts with a larger or equal letter than the next one follows,
in its letter's bucket, the order of the suffix one letter later; the others do
so from the other end.  So it is enough to sort the few suffixes where the
direction turns (Nong, Zhang and Chan 2009; Bingmann, Fischer and Osipov 2013 for
the external form).  They are named by their piece of text up to the next turn,
and the string of names is sorted in turn.

The priority queue between the buckets is one queue for each letter.  Entries
reach it in order, so it never has to sort, and each bucket is worked off in
whole arrays.
"""

from __future__ import annotations

import tempfile

import numpy as np

from souqline.llm.textbytes import INVERSE, MULTIPLIER, mix, power_table

# Queued positions held in memory; more go to a temporary file of the task.
QUEUED_POSITIONS = 1 << 23


class LetterQueues:
    """First in, first out queues of positions, one for each letter."""

    def __init__(self, letters: int, limit: int = QUEUED_POSITIONS):
        self.parts: list[list[np.ndarray]] = [[] for _ in range(letters)]
        self.spilled: list[list[tuple[int, int]]] = [[] for _ in range(letters)]
        self.limit, self.held, self.file = limit, 0, None

    def push(self, letters: np.ndarray, positions: np.ndarray) -> None:
        """Append each position to the queue of its letter, keeping their order."""
        order = np.argsort(letters, kind="stable")
        counts = np.bincount(letters)
        ends = np.cumsum(counts)
        positions = positions[order]
        for letter in np.flatnonzero(counts):
            self.parts[letter].append(positions[ends[letter] - counts[letter]:ends[letter]])
        self.held += len(positions)
        if self.held > self.limit:
            self._spill()

    def _spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        self.file.seek(0, 2)
        for letter, parts in enumerate(self.parts):
            if parts:
                data = np.concatenate(parts)
                self.spilled[letter].append((self.file.tell(), len(data)))
                self.file.write(data.tobytes())
                parts.clear()
        self.held = 0

    def pop(self, letter: int) -> np.ndarray:
        """Everything queued for a letter, in order."""
        found = []
        for start, count in self.spilled[letter]:
            self.file.seek(start)
            found.append(np.frombuffer(self.file.read(4 * count), np.int32))
        parts, self.parts[letter], self.spilled[letter] = self.parts[letter], [], []
        self.held -= sum(map(len, parts))
        return np.concatenate([np.zeros(0, np.int32), *found, *parts])


def _induce(text: np.ndarray, turns: np.ndarray, letters: int) -> np.ndarray:
    """Order of all suffixes from the order of the turning ones."""
    falling: list[np.ndarray] = []
    queues = LetterQueues(letters)
    turning = LetterQueues(letters)
    turning.push(text[turns], turns)
    for letter in range(letters):
        done = []
        current = queues.pop(letter)
        while len(current):
            done.append(current)
            before = current[current > 0] - 1
            own = text[before]
            if (own > letter).any():
                queues.push(own[own > letter], before[own > letter])
            current = before[own == letter]
        falling.append(np.concatenate([np.zeros(0, np.int32), *done]))
        before = turning.pop(letter)
        before = before[before > 0] - 1
        if len(before):
            queues.push(text[before], before)
    rising: list[np.ndarray] = []
    queues = LetterQueues(letters)
    for letter in range(letters - 1, -1, -1):
        done = []
        # The end of the text is the smallest suffix of all and follows from none.
        current = queues.pop(letter) if letter else np.append(queues.pop(0), np.int32(len(text) - 1))
        while len(current):
            done.append(current)
            before = current[current > 0] - 1
            own = text[before]
            if (own < letter).any():
                queues.push(own[own < letter], before[own < letter])
            current = before[own == letter]
        rising.append(np.concatenate([np.zeros(0, np.int32), *done])[::-1])
        before = falling[letter][::-1]
        before = before[before > 0] - 1
        own = text[before]
        if (own < letter).any():
            queues.push(own[own < letter], before[own < letter])
    return np.concatenate([part for letter in range(letters) for part in (falling[letter], rising[letters - 1 - letter])])


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, sorted by at least their first ``depth`` letters.

    ``text`` holds small numbers (uint16) and ends with its only 0.  Suffixes
    that agree for ``depth`` letters stand together, in any order.
    """
    n = len(text)
    letters = int(text.max()) + 1
    change = np.flatnonzero(text[1:] != text[:-1])
    following = np.searchsorted(change, np.arange(n - 1))
    rises = np.append(text[change[following]] < text[change[following] + 1], True)
    turn = np.zeros(n, bool)
    turn[1:] = rises[1:] & ~rises[:-1]
    turns = np.flatnonzero(turn).astype(np.int32)
    first = _induce(text, turns, letters)
    first = first[turn[first]]
    # Name the turning suffixes by their text up to and with the next turn.
    ends = np.append(turns[1:], n - 1) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * power_table(MULTIPLIER, n), out=sums[1:])
    pieces = mix((sums[ends] - sums[turns]) * power_table(INVERSE, n)[turns] + (ends - turns).astype(np.uint64))
    number = np.zeros(n, np.int32)
    number[turns] = np.arange(len(turns))
    order = number[first]
    names = np.zeros(len(turns) + 1, np.uint64)
    names[order] = np.cumsum(np.append(True, pieces[order[1:]] != pieces[order[:-1]])).astype(np.uint64)
    # Sort the string of names, each round by twice as many; a name covers two letters or more.
    step = 1
    while step * 2 < depth + 2 and int(names.max()) < len(turns):
        later = np.zeros(len(turns), np.uint64)
        later[:-step or None] = names[step:-1] if step < len(turns) else later[:0]
        keys = names[:-1] << np.uint64(32) | later
        order = np.argsort(keys)
        names[order] = np.cumsum(np.append(True, keys[order[1:]] != keys[order[:-1]])).astype(np.uint64)
        step *= 2
    return _induce(text, turns[order], letters)
