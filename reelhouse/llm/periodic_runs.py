"""Find stretches of text that repeat with a period, and collapse them.

A run repeats its first words at least four times over.  Every word of a
stretch extends a suffix automaton's text by one; the path from its new prefix
to the automaton's root holds the last earlier place of each of its endings.
Recolouring that path with the new place (a link-cut tree keeps equally coloured
parts together) shows each earlier place once, with the length shared with it.
Where the distance is short against that length, the words repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelhouse.llm.words import Words, find_words, runs as word_runs, slices, utf8

MIN_LENGTH = 6
MIN_PERIODS = 4
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """``(lengths, links, prefixes)``: per state its longest string and its link,
    and per word the state of the text up to it.  State 0 is the root."""
    steps, lengths, links, prefixes = [{}], [0], [-1], []
    last = 0
    for word in words:
        state, at = len(steps), last
        steps.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        while at >= 0 and word not in steps[at]:
            steps[at][word] = state
            at = links[at]
        if at >= 0:
            after = steps[at][word]
            if lengths[after] > lengths[at] + 1:
                copy = len(steps)
                steps.append(dict(steps[after]))
                lengths.append(lengths[at] + 1)
                links.append(links[after])
                links[after] = copy
                while at >= 0 and steps[at].get(word) == after:
                    steps[at][word] = copy
                    at = links[at]
                after = copy
            links[state] = after
        prefixes.append(state)
        last = state
    return lengths, links, prefixes


class LastPlaces:
    """A tree whose paths to the root are recoloured; equally coloured parts of a
    path form a splay tree by depth, with the colour at its top.  Node 0 is none."""

    def __init__(self, parents: list[int]) -> None:
        self.up = [max(p, 0) for p in parents]
        self.above, self.below, self.colour = ([0] * len(parents) for _ in range(3))

    def _turn(self, x: int) -> None:
        """Lift ``x`` over its parent in the splay tree."""
        up, above, below = self.up, self.above, self.below
        parent = up[x]
        top = up[parent]
        if above[top] == parent and top:
            above[top] = x
        elif below[top] == parent and top:
            below[top] = x
        else:
            self.colour[x] = self.colour[parent]
        if above[parent] == x:
            child = above[parent] = below[x]
            below[x] = parent
        else:
            child = below[parent] = above[x]
            above[x] = parent
        if child:
            up[child] = parent
        up[parent], up[x] = x, top

    def _inner(self, x: int) -> bool:
        parent = self.up[x]
        return parent > 0 and (self.above[parent] == x or self.below[parent] == x)

    def recolour(self, node: int, colour: int) -> Iterator[tuple[int, int]]:
        """Colour the path from ``node`` to the root; yields each part's old
        colour (0: none) and its deepest node."""
        deeper, x = 0, node
        while x:
            while self._inner(x):
                parent = self.up[x]
                if self._inner(parent):
                    same_side = (self.above[parent] == x) == (self.above[self.up[parent]] == parent)
                    self._turn(parent if same_side else x)
                self._turn(x)
            yield self.colour[x], x
            if self.below[x]:
                self.colour[self.below[x]] = self.colour[x]
            self.below[x] = deeper
            deeper, x = x, self.up[x]
        self.colour[deeper] = colour


def find_runs(words: list[int]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start, then period.

    A run has at least 6 words and 4 times its smallest period, and no
    neighbouring word continues it.
    """
    lengths, links, prefixes = suffix_automaton(words)
    places, ends = LastPlaces(links), {}
    for end, node in enumerate(prefixes, 1):
        for earlier, deepest in places.recolour(node, end):
            shared, period = lengths[deepest], end - earlier
            if earlier and shared >= (MIN_PERIODS - 1) * period and shared + period >= MIN_LENGTH:
                ends[end - shared - period, period] = end
    return sorted((start, end - start, period) for (start, period), end in ends.items())


def repeating_stretches(words: Words) -> list[tuple[int, int]]:
    """``(first word, end word)`` of the stretches that can hold runs.

    Inside a run of period q, each three words from the second period on stand
    at most q words after the same three.  So a stretch of t such places holds
    no period above (t + 2) / 3, and places with a longer way back drop out.
    """
    first, triples = word_runs(words, 3)
    order = np.lexsort((first, triples, words.rows[first]))
    same = (triples[order][1:] == triples[order][:-1]) & (words.rows[first[order]][1:] == words.rows[first[order]][:-1])
    back = first[order][1:][same] - first[order][:-1][same]
    places = first[order][1:][same]
    order = np.argsort(places)
    places, back = places[order], back[order]
    while len(places):
        parts = np.concatenate(([True], (np.diff(places) > 1) | (np.diff(words.rows[places]) > 0)))
        part = np.cumsum(parts) - 1
        size = np.bincount(part)
        keep = (size[part] >= MIN_LENGTH - 3) & (3 * back <= size[part] + 2)
        if keep.all():
            break
        places, back = places[keep], back[keep]
    if not len(places):
        return []
    begins, ends = places[parts] - (size + 2) // 3, places[np.append(np.flatnonzero(parts)[1:], len(places)) - 1] + 3
    rows = words.rows[places[parts]]
    stretches: list[tuple[int, int]] = []
    for begin, end in zip(np.maximum(begins, np.searchsorted(words.rows, rows)).tolist(), ends.tolist(), strict=True):
        # Stretches that overlap are searched as one, so that none cuts another's run.
        while stretches and stretches[-1][1] > begin:
            begin = min(begin, stretches.pop()[0])
        stretches.append((begin, end))
    return stretches


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, data, bounds in slices(batch.column("text")):
            words = find_words(data, bounds)
            starts = np.searchsorted(words.rows, np.arange(b - a + 1))
            found = [[] for _ in range(b - a)]
            stays = np.ones(len(words.rows), dtype=bool)
            for begin, end in repeating_stretches(words):
                row = words.rows[begin]
                for start, length, period in find_runs(words.hashes[begin:end].tolist()):
                    found[row].append((begin + start - starts[row], length, period))
                    stays[begin + start + period:begin + start + length] = False
            texts = []
            for i in range(b - a):
                own = data[bounds[i]:bounds[i + 1]].tobytes().split()
                if found[i]:
                    own = [own[k] for k in np.flatnonzero(stays[starts[i]:starts[i + 1]])]
                texts.append(b" ".join(own))
            yield pa.record_batch([batch.column("doc_id")[a:b], pa.array(np.diff(starts)), pa.array(found, pa.list_(RUN)),
                                   pa.array(texts, pa.binary()).cast(pa.string(), safe=False)], ["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs`` (``doc_id, text``).

    ``runs`` lists ``start, length, period`` in words, by start, then period.
    ``collapsed`` is the text with one space between words and only the first
    period of each run.  NULL and empty texts have no words and an empty
    ``collapsed``; repeated rows and ids stay, other columns are ignored.  A text
    is searched whole, in memory of about a kilobyte per repeating word.
    """
    return docs.select("doc_id", utf8("text").alias("text")).mapInArrow(
        _collapse, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
