"""Passages that repeat the same words over and over, found with suffix trees.

A run is a stretch of words with a period that it holds at least four times.
Each run has a Lyndon root: a word sequence, smaller than all its own ends, that
the run repeats.  The longest Lyndon word from a position ends at the next
smaller suffix, in either order of the alphabet, and the trees of the text and
of its reversal say how far its period goes on to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least this many words and this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
GRAM = 3


class SuffixTree:
    """Suffix tree of a list of numbers from 1, built online; answers how long two suffixes agree."""

    def __init__(self, text: list[int]):
        text = [*text, 0]
        self.size, width = len(text), max(text) + 1
        start, end, link = [0], [0], [0]
        edges: dict[int, int] = {}
        suffix: list[int] = [-1]
        node = edge = length = waiting = leaves = 0
        for at, sign in enumerate(text):
            waiting += 1
            made = 0
            while waiting:
                if not length:
                    edge = at
                key = node * width + text[edge]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(start)
                    start.append(at), end.append(self.size), link.append(0), suffix.append(leaves)
                    leaves += 1
                    if made:
                        link[made], made = node, 0
                else:
                    first = start[child]
                    span = end[child] - first
                    if length >= span and suffix[child] < 0:
                        node, edge, length = child, edge + span, length - span
                        continue
                    if text[first + length] == sign:
                        length += 1
                        if made:
                            link[made] = node
                        break
                    fork = len(start)
                    start += first, at
                    end += first + length, self.size
                    link += 0, 0
                    suffix += -1, leaves
                    leaves += 1
                    start[child] = first + length
                    edges[key] = fork
                    edges[fork * width + sign] = fork + 1
                    edges[fork * width + text[first + length]] = child
                    if made:
                        link[made] = fork
                    made = fork
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - waiting + 1
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        order = np.argsort(keys)
        self._children = np.fromiter(edges.values(), np.int64, len(edges))[order].tolist()
        self._heads = np.searchsorted(keys[order] // width, np.arange(len(start) + 1)).tolist()
        self._ends_here = (keys[order] % width == 0).tolist()
        self._spans, self._suffix = [b - a for a, b in zip(start, end)], suffix
        self._tour()

    def _tour(self) -> None:
        """Walk the tree once; between two neighbouring leaves, note the depth of the highest node passed, their common ancestor."""
        children, heads, spans, suffix = self._children, self._heads, self._spans, self._suffix
        leaves, least, todo = [], [], [(0, 0, 0)]
        while todo:
            node, depth, above = todo.pop()
            if suffix[node] >= 0:
                leaves.append(suffix[node])
                least.append(above)
                continue
            low, high = heads[node], heads[node + 1]
            for child in children[high - 1 : low : -1]:
                todo.append((child, depth + spans[child], depth))
            child = children[low]
            todo.append((child, depth + spans[child], above))
        self.rank = np.empty(self.size, np.int64)
        self.rank[leaves] = np.arange(self.size)
        self._levels = [np.array(least, np.int32)]
        step = 1
        while 2 * step <= self.size:
            last = self._levels[-1]
            self._levels.append(np.minimum(last[:-step], last[step:]))
            step *= 2

    def turned_ranks(self) -> np.ndarray:
        """Ranks of the suffixes with the alphabet turned round; the end of the text still comes first."""
        children, heads, suffix = self._children, self._heads, self._suffix
        leaves, todo = [], [0]
        while todo:
            node = todo.pop()
            if suffix[node] >= 0:
                leaves.append(suffix[node])
                continue
            low, high = heads[node], heads[node + 1]
            if self._ends_here[low]:
                todo += children[low + 1 : high]
                todo.append(children[low])
            else:
                todo += children[low:high]
        rank = np.empty(self.size, np.int64)
        rank[leaves] = np.arange(self.size)
        return rank

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many signs the suffixes from ``a`` and from ``b`` have in common, for pairs of different suffixes."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        found = np.empty(len(low), np.int64)
        for one in np.unique(level):
            at = np.flatnonzero(level == one)
            table = self._levels[one]
            found[at] = np.minimum(table[low[at]], table[high[at] - (1 << int(one))])
        return found


def _next_smaller(rank: list[int]) -> list[int]:
    """For each place the next one of a lower rank."""
    found, open_ = [0] * len(rank), []
    for at, own in enumerate(rank):
        while open_ and rank[open_[-1]] > own:
            found[open_.pop()] = at
        open_.append(at)
    return found


def _segment_runs(text: list[int], words: int, periods: int) -> np.ndarray:
    """All runs of a text, as rows of start, length and period."""
    n = len(text)
    tree, turned = SuffixTree(text), SuffixTree(text[::-1])
    found = []
    for rank in (tree.rank, tree.turned_ranks()):
        begin, end = np.arange(n), np.array(_next_smaller(rank.tolist())[:n])
        period = end - begin
        right, left = tree.common(begin, end), turned.common(n - begin, n - end)
        length = period + left + right
        fits = length >= np.maximum(words, periods * period)
        found.append(np.stack((begin - left, length, period), axis=1)[fits])
    return np.unique(np.concatenate(found), axis=0)


def _suspects(ids: np.ndarray, words: int, periods: int) -> list[tuple[int, int]]:
    """Parts of a text outside of which there can't be a run.

    Beyond its first period, every three words in a run have occurred not more
    than a period before, and a period is a small part of the run.
    """
    n = len(ids)
    if n < words:
        return []
    codes = ids[:-2]
    for shift in (1, 2):
        codes = np.unique(codes, return_inverse=True)[1] * (int(ids.max()) + 1) + ids[shift : n - 2 + shift]
    order = np.argsort(codes, kind="stable")
    back = np.full(len(codes), n)
    same = codes[order[1:]] == codes[order[:-1]]
    back[order[1:][same]] = (order[1:] - order[:-1])[same]
    seen = back < n
    while True:
        edges = np.flatnonzero(np.diff(np.concatenate(([False], seen, [False])).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        most = (ends - starts + GRAM - 1) // (periods - 1)
        kept = seen.copy()
        kept[seen] = back[seen] <= np.repeat(most, ends - starts)
        if (kept == seen).all():
            break
        seen = kept
    parts: list[tuple[int, int]] = []
    for start, end, period in zip(starts.tolist(), ends.tolist(), most.tolist()):
        low, high = max(0, start - period - 1), min(n, end + GRAM)
        if parts and low <= parts[-1][1]:
            low, high = min(low, parts[-1][0]), max(high, parts[-1][1])
            parts.pop()
        parts.append((low, high))
    return parts


def find_runs(words: list, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """All runs in a list of words, by start and period, as rows of start, length and period."""
    numbers: dict = {}
    ids = np.array([numbers.setdefault(word, len(numbers) + 1) for word in words], np.int64)
    found = [np.zeros((0, 3), np.int64)]
    for low, high in _suspects(ids, least_words, least_periods):
        runs = _segment_runs((np.unique(ids[low:high], return_inverse=True)[1] + 1).tolist(), least_words, least_periods)
        found.append(runs + np.array([low, 0, 0]))
    found = np.concatenate(found)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [word for word, stays in zip(words, kept) if stays]


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """Runs of repeated words in every document, and its text with each run cut to one period.

    Words are runs of signs other than ASCII white space and are compared as
    they stand.  Returns ``doc_id``, ``runs`` (an array of ``start``, the first
    word's number from 0, ``length`` and ``period``, by start and period) and
    ``collapsed``, the words that stay with single spaces between them.  Null,
    empty and blank texts have no runs and an empty ``collapsed``.  Each row is
    looked at by itself, so repeated rows and null ids come back as they are.
    """
    run = "struct<start: long, length: long, period: long>"

    @F.arrow_udf(f"struct<runs: array<{run}>, collapsed: string>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ends, runs, texts = [0], [np.zeros((0, 3), np.int64)], []
            for text in batch:
                words = (text.as_py() or "").encode().split()
                runs.append(find_runs(words, least_words, least_periods))
                ends.append(ends[-1] + len(runs[-1]))
                texts.append(b" ".join(collapse(words, runs[-1]) if len(runs[-1]) else words).decode())
            every = np.concatenate(runs)
            spans = pa.StructArray.from_arrays([pa.array(every[:, i]) for i in range(3)], ["start", "length", "period"])
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans), pa.array(texts, pa.string())], ["runs", "collapsed"])

    return docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")


def run_report(docs: DataFrame) -> DataFrame:
    """One row for each document: how many runs it has, the one with most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first counts, then the one with the
    smaller period.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("e"), (-r["start"]).alias("s"), (-r["period"]).alias("p"), r["length"].alias("n"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = periodic_runs(docs).withColumn("best", best)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.s")).alias("start"), F.col("best.n").alias("length"),
        (-F.col("best.p")).alias("period"), F.expr("best.n * 1000 div -best.p").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
