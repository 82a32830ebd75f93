"""A BM25 index of benchmark items, searched by block-max WAND.

The index holds short pieces of the items. Scores are divided by the score that
a piece gives itself, so 1 means that a passage has all its words and one
threshold serves pieces of any length. For each word the postings lie in blocks,
each with its highest score; the search skips all blocks and pieces that can't
reach the threshold.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

import numpy as np

WORD = re.compile(r"\w+")
PIECE_WORDS, BLOCK = 64, 16
K1, B = 1.2, 0.75
#: Share of a piece's score whose words the first bound takes as given.
LEFT_OUT = 0.3


def plain_words(text: str) -> list[str]:
    """Runs of letters, digits and underscores, in lower case."""
    return WORD.findall(text.lower())


def pieces(words: Sequence[str]) -> list[Sequence[str]]:
    """The words in pieces of at most PIECE_WORDS, half overlapping."""
    starts = range(0, max(1, len(words) - PIECE_WORDS // 2), PIECE_WORDS // 2)
    return [words[s : s + PIECE_WORDS] for s in starts]


class WordStatistics:
    """How many pieces there are, their words, and in how many pieces each word stands."""

    def __init__(self) -> None:
        self.pieces, self.words, self.frequency = 0, 0, Counter()

    def add(self, items: Iterable[Sequence[str]]) -> WordStatistics:
        for words in items:
            for piece in pieces(words) if words else ():
                self.pieces += 1
                self.words += len(piece)
                self.frequency.update(set(piece))
        return self


class ItemIndex:
    def __init__(self, items: Sequence[Sequence[str]], statistics: WordStatistics | None = None):
        """``items``: the words of each item; items without words are never found.

        An index of some of many items needs the ``statistics`` of all, so that
        scores don't depend on which items share an index.
        """
        every = statistics or WordStatistics().add(items)
        self.item_of, bags = [], []
        for item, words in enumerate(items):
            for piece in pieces(words) if words else ():
                self.item_of.append(item)
                bags.append(Counter(piece))
        frequency, mean = every.frequency, every.words / max(1, every.pieces)
        found: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for piece, bag in enumerate(bags):
            norm = K1 * (1 - B + B * sum(bag.values()) / mean)
            scores = {w: math.log(1 + (every.pieces - frequency[w] + 0.5) / (frequency[w] + 0.5)) * n * (K1 + 1) / (n + norm) for w, n in bag.items()}
            whole = sum(scores.values())
            for word, score in scores.items():
                found[word].append((piece, score / whole))
        self.term = {word: i for i, word in enumerate(found)}
        self.ids = [[p for p, _ in postings] for postings in found.values()]
        self.scores = [[s for _, s in postings] for postings in found.values()]
        self.block_best = [[max(s[i : i + BLOCK]) for i in range(0, len(s), BLOCK)] for s in self.scores]
        #: The highest score of each term, then 0 for words that no item has.
        self.best = np.array([*(max(s) for s in self.scores), 0.0])

        # For the first bound: the postings of each piece but those of its commonest words, which add up to LEFT_OUT at most.
        kept: list[list[tuple[int, float]]] = [[] for _ in self.ids]
        self.left_out = np.zeros(len(bags))
        for piece, bag in enumerate(bags):
            for word in sorted(bag, key=lambda w: (-frequency[w], w)):
                term = self.term[word]
                score = self.scores[term][bisect_left(self.ids[term], piece)]
                if self.left_out[piece] + score <= LEFT_OUT:
                    self.left_out[piece] += score
                else:
                    kept[term].append((piece, score))
        self.kept_count = np.array([*map(len, kept), 0])
        self.kept_start = np.cumsum(self.kept_count) - self.kept_count
        self.kept_piece = np.array([p for postings in kept for p, _ in postings], np.int64)
        self.kept_score = np.array([x for postings in kept for _, x in postings])

    def likely_passages(self, terms: np.ndarray, half: np.ndarray, least: float) -> np.ndarray:
        """Passages in which some piece may score ``least``, by the number of their first half.

        ``half`` numbers the half passage in which each word stands, with a gap
        between documents. A word counts as often as it stands there, and the
        words left out count as present, so no score is higher than its bound
        here. ``least`` must exceed LEFT_OUT.
        """
        n_pieces, count = len(self.item_of), self.kept_count[terms]
        first = np.repeat(self.kept_start[terms] - np.cumsum(count) + count, count)
        at = first + np.arange(len(first))
        keys, place = np.unique(np.repeat(half, count) * n_pieces + self.kept_piece[at], return_inverse=True)
        if not len(keys):
            return keys
        own = np.bincount(place, self.kept_score[at])
        after = np.minimum(np.searchsorted(keys, keys + n_pieces), len(keys) - 1)
        both = own + np.where(keys[after] == keys + n_pieces, own[after], 0.0)
        missing = least - 1e-9 - self.left_out[keys % n_pieces]
        return np.unique(np.concatenate([keys[both >= missing] // n_pieces, keys[own >= missing] // n_pieces - 1]))

    def search(self, terms: Iterable[int], least: float) -> list[tuple[int, float]]:
        """Pieces that score at least ``least`` for the distinct ``terms``, with their scores."""
        ids, end, found = self.ids, len(self.item_of), []
        cursors = [[ids[t][0], 0, t] for t in terms]  # current piece, its place in the postings, term

        def advance(cursor: list, piece: int) -> None:
            cursor[1] = bisect_left(ids[cursor[2]], piece, cursor[1])
            cursor[0] = ids[cursor[2]][cursor[1]] if cursor[1] < len(ids[cursor[2]]) else end

        while True:
            cursors.sort()
            bound, pivot = 0.0, None
            for k, (piece, _, term) in enumerate(cursors):
                if piece == end:
                    break
                bound += self.best[term]
                if bound >= least:
                    pivot = k
                    break
            if pivot is None:
                return found
            piece = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == piece:
                pivot += 1
            # The best scores of the blocks where the pivot piece would lie, and where the first of them ends.
            bound, next_piece = 0.0, cursors[pivot + 1][0] if pivot + 1 < len(cursors) else end
            for _, at, term in cursors[: pivot + 1]:
                at = bisect_left(ids[term], piece, at)
                if at < len(ids[term]):
                    block = at // BLOCK
                    bound += self.block_best[term][block]
                    next_piece = min(next_piece, ids[term][min(len(ids[term]), (block + 1) * BLOCK) - 1] + 1)
            if bound < least:
                for cursor in cursors[: pivot + 1]:
                    if cursor[0] < next_piece:
                        advance(cursor, max(next_piece, piece + 1))
            elif cursors[0][0] == piece:
                score = sum(self.scores[term][at] for _, at, term in cursors[: pivot + 1])
                if score >= least:
                    found.append((piece, score))
                for cursor in cursors[: pivot + 1]:
                    advance(cursor, piece + 1)
            else:
                for cursor in cursors[:pivot]:
                    if cursor[0] < piece:
                        advance(cursor, piece)
