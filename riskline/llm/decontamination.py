"""Benchmark passages in documents, found by multi-pattern search.

Benchmark items are cut into windows of ten words.  All windows are searched at
once in the manner of Wu and Manber: a table over blocks of eight bytes says how
far the search may jump, the block that ends the shared window length picks a
bucket of windows, and these are compared byte by byte.  The search runs in
many places of a batch of texts side by side.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.llm.texts import join_words, text_slices, word_table

WINDOW = 10
#: Bytes of benchmark text that one pass sends to the tasks; more text takes more passes.
PASS_BYTES = 16 << 20
#: Words are runs of a-z, 0-9 and all signs beyond ASCII.
WORDS = word_table(bytes(b for b in range(128) if not chr(b).isalnum()))
BLOCK = 8
LANE = 512
FOUND = "struct<n_words: bigint, spans: array<struct<first: bigint, last: bigint>>, items: array<string>>"


class WindowSearch:
    """Shift table and buckets for windows of about one length."""

    def __init__(self, windows: list[bytes]):
        self.least = min(map(len, windows))
        self.block = min(BLOCK, self.least)
        bits = int(np.clip(np.ceil(np.log2(len(windows) * self.least * 8)), 12, 24))
        self.drop = np.uint64(64 - bits)
        self.shifts = np.full(1 << bits, min(self.least - self.block + 1, 255), np.uint8)
        heads = np.frombuffer(b"".join(w[: self.least] for w in windows), np.uint8).reshape(-1, self.least)
        for end in range(self.block, self.least + 1):
            at = self._slot(self._blocks(np.pad(heads, ((0, 0), (BLOCK, 0))), end + BLOCK))
            self.shifts[at] = np.minimum(self.shifts[at], min(self.least - end, 255))
        self.buckets: dict[int, list[bytes]] = defaultdict(list)
        for window, block in zip(windows, self._blocks(np.pad(heads, ((0, 0), (BLOCK, 0))), self.least + BLOCK).tolist()):
            self.buckets[block].append(window)
        self.keys = np.array(sorted(self.buckets), np.uint64)

    def _blocks(self, rows: np.ndarray, end: int) -> np.ndarray:
        return self._masked(np.ascontiguousarray(rows[:, end - BLOCK : end]).view(np.uint64).reshape(-1))

    def _masked(self, blocks: np.ndarray) -> np.ndarray:
        return blocks >> np.uint64(8 * (BLOCK - self.block))

    def _slot(self, blocks: np.ndarray) -> np.ndarray:
        return ((blocks * np.uint64(0x9E3779B97F4A7C15)) >> self.drop).astype(np.intp)

    def find(self, text: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Start and window of every occurrence."""
        padded = np.concatenate((np.zeros(BLOCK, np.uint8), text, np.zeros(BLOCK, np.uint8)))
        ending = np.ndarray(len(text) + 1, np.uint64, padded, strides=(1,))  # the eight bytes before each position
        last = len(text) - self.least
        at = np.arange(0, last + 1, LANE)
        stop = np.minimum(at + LANE, last + 1)
        found = []
        while len(at):
            blocks = self._masked(ending[at + self.least])
            jump = self.shifts[self._slot(blocks)]
            if (hit := jump == 0).any():
                place = np.searchsorted(self.keys, blocks[hit])
                same = self.keys[np.minimum(place, len(self.keys) - 1)] == blocks[hit]
                found.append((at[hit][same], blocks[hit][same]))
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        whole = text.tobytes()
        for starts, blocks in found:
            for start, block in zip(starts.tolist(), blocks.tolist()):
                for window in self.buckets[block]:
                    if whole.startswith(window, start):
                        yield start, window


class BenchmarkSearch:
    """Windows of benchmark items, searched in bands of similar length so that short ones don't shorten all jumps."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.owners: dict[bytes, set[str | None]] = defaultdict(set)
        for item, text in items:
            raw = np.frombuffer((text or "").encode(), np.uint8)
            joined, starts, ends, _ = join_words(raw, np.array([0, len(raw)]), WORDS)
            for first in range(max(1, len(starts) - window + 1) if len(starts) else 0):
                final = min(first + window, len(starts)) - 1
                self.owners[joined[starts[first] - 1 : ends[final] + 1].tobytes()].add(item)
        bands = defaultdict(list)
        for pattern in sorted(self.owners):
            bands[min(len(pattern).bit_length(), 6)].append(pattern)
        self.searches = [WindowSearch(patterns) for patterns in bands.values()]

    def scan(self, data: np.ndarray, offsets: np.ndarray) -> list[dict]:
        joined, starts, _, words = join_words(data, offsets, WORDS)
        marks, items = np.zeros(len(starts) + 1, np.int64), defaultdict(set)
        for search in self.searches:
            for at, window in search.find(joined):
                first = int(np.searchsorted(starts, at + 1))
                marks[first] += 1
                marks[first + window.count(b" ") - 1] -= 1
                items[int(np.searchsorted(words, first, side="right")) - 1].update(self.owners[window])
        covered = np.cumsum(marks) > 0
        rows = []
        for i, (low, high) in enumerate(zip(words[:-1].tolist(), words[1:].tolist())):
            spans = []
            if i in items:
                edges = np.flatnonzero(np.diff(np.concatenate(([False], covered[low:high], [False])).astype(np.int8))).tolist()
                spans = [{"first": a, "last": b - 1} for a, b in zip(edges[::2], edges[1::2])]
            rows.append({"n_words": high - low, "spans": spans, "items": sorted(x for x in items.get(i, ()) if x is not None)})
        return rows


def _search_column(text: Column, items: list[tuple[str | None, str | None]], window: int) -> Column:
    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))), ("items", pa.list_(pa.string()))])

    @F.arrow_udf(FOUND)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        search = BenchmarkSearch(items, window)
        for batch in batches:
            yield pa.array([row for _, _, data, offsets in text_slices(batch) for row in search.scan(data, offsets)], kind)

    return scan.asNondeterministic()(text)


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text_column: str = "text", item_column: str = "item_id",
    item_text: str = "text", result: str = "benchmark_text", pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Add a column that says where benchmark windows occur in each document.

    ``result`` holds ``n_words``, the covered word ranges ``spans`` (first and
    last word, from 0) and the ids of the ``items`` found, as text.  Null texts
    have no words; an item of fewer than ``window`` words is one window, one
    without words is none; items without an id cover words but name no item.  A
    column of the name ``result`` is replaced.

    The benchmark is measured first.  Above ``pass_bytes`` it is split by hash
    and searched in several passes over the documents, each of which is written
    to the checkpoint folder before the next, so a task holds one part only.
    """
    size = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    passes = int(size // pass_bytes) + 1
    names = []
    for part in range(passes):
        chosen = benchmark.where(F.pmod(F.xxhash64(item_text, item_column), F.lit(passes)) == part)
        items = [tuple(row) for row in chosen.select(F.col(item_column).cast("string"), item_text).collect()]
        names.append(f"{result}_{part}_of_{passes}")
        docs = docs.withColumn(names[-1], _search_column(F.col(text_column), items, window))
        docs = docs.checkpoint() if passes > 1 else docs
    gather = lambda field: F.flatten(F.array(*[F.col(f"{name}.{field}") for name in names]))
    merged = F.struct(F.col(f"{names[0]}.n_words").alias("n_words"), gather("spans").alias("spans"), F.array_sort(F.array_distinct(gather("items"))).alias("items"))
    return docs.withColumn(result, F.col(names[0]) if passes == 1 else merged).drop(*names)


def covered_words(spans: Column) -> Column:
    """Number of words that lie in any of the spans."""
    each = F.transform(spans, lambda s: F.sequence(s["first"], s["last"]))
    return F.size(F.array_distinct(F.flatten(each))).cast("long")


def contamination_report(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """One row per document: words, words in benchmark windows, items found and a digest of their ids."""
    found = F.col("benchmark_text")
    ids = F.array_join(found["items"], ",")
    report = find_benchmark_text(docs.select("doc_id", "text"), benchmark, **options).select(
        "doc_id",
        found["n_words"].alias("n_words"),
        covered_words(found["spans"]).alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
    )
    return report.withColumn("contaminated", F.col("n_hit") > 0)


def keep_clean(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Documents without any benchmark window; all columns stay."""
    found = "benchmark text in this document"
    return find_benchmark_text(docs, benchmark, result=found, **options).where(F.size(F.col(found)["spans"]) == 0).drop(found)
