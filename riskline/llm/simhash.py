"""SimHash fingerprints and exact near-duplicate groups through vantage-point trees.

Two fingerprints that differ in at most four of 64 bits differ in at most one
bit of one of three bands of 21 or 22 bits.  So each band has a vantage-point tree
over Hamming distance: a node keeps the fingerprints up to a radius on one side
and those from that radius on the other, and by the triangle inequality no pair
within one bit is parted.  The upper levels, chosen from a bounded sample, deal
fingerprints out to shards (those on a boundary go to both sides); the lower
levels are built inside each shard, where leaves compare whole fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.llm.components import connected_components
from riskline.llm.texts import join_words, text_slices, word_table
from riskline.session import fresh_path

SHINGLE = 4
MAX_BITS = 4
SEED = 42
WORDS = word_table(b" \t\n\v\f\r")
LEAF = 256
#: Fingerprints that choose the upper levels of the trees, and how many a shard should hold.
SAMPLE = 4096
SHARD_ROWS = 20_000


def fingerprints(data: np.ndarray, offsets: np.ndarray, shingle: int) -> np.ndarray:
    """The 64-bit fingerprint of each text."""
    from xxhash import xxh64_intdigest

    joined, starts, ends, words = join_words(data, offsets, WORDS)
    counts = np.diff(words)
    shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    found = np.zeros(len(counts), np.uint64)
    if not shingles.any():
        return found
    text = joined.tobytes()
    total = np.cumsum(shingles)
    first = np.arange(total[-1]) + np.repeat(words[:-1] - (total - shingles), shingles)
    final = np.minimum(first + shingle, np.repeat(words[1:], shingles)) - 1
    parts = [text[a:b] for a, b in zip(starts[first].tolist(), ends[final].tolist())]
    hashes = np.fromiter(map(xxh64_intdigest, parts, repeat(SEED)), np.uint64, len(parts))
    some = np.flatnonzero(shingles)
    heads = (total - shingles)[some]
    bits = np.empty((len(some), 64), bool)
    for bit in range(64):
        ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), heads)
        bits[:, bit] = ones * 2 > shingles[some]
    found[some] = np.packbits(bits, axis=1, bitorder="little").view(np.uint64).reshape(-1)
    return found


def simhash(text: Column, shingle: int = SHINGLE) -> Column:
    """Fingerprint of a text column as a signed 64-bit number; texts without words have 0."""

    @F.arrow_udf("long")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [fingerprints(data, offsets, shingle) for _, _, data, offsets in text_slices(batch, 1 << 20)]
            yield pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))

    return scan(text)


def bands_for(bits: int) -> list[tuple[int, int]]:
    """The fewest bands (shift and width) of which one differs in at most one bit if the whole does in ``bits``."""
    count = max(1, bits // 2 + 1)
    edges = [64 * i // count for i in range(count + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def band_of(prints: np.ndarray, shift: int, width: int) -> np.ndarray:
    """The ``width`` bits of each fingerprint from ``shift`` on."""
    return (prints >> np.uint64(shift)) & np.uint64((1 << width) - 1)


def _split(bands: np.ndarray, vantage: int) -> tuple[np.ndarray, int]:
    """Distances to the vantage point, and the radius whose larger side is smallest; both sides hold the boundary."""
    away = np.bitwise_count(bands ^ vantage)
    at = np.bincount(away, minlength=65)
    inner = np.cumsum(at)
    return away, int(np.argmin(np.maximum(inner, len(bands) - inner + at)))


class Shards:
    """Upper levels of one band's tree: sends values to every shard whose region they touch."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth, self.nodes = depth, {}
        self._grow(1, sample, depth)

    def _grow(self, node: int, values: np.ndarray, depth: int) -> None:
        if depth and len(values):
            vantage = values[0]
            away, radius = _split(values, vantage)
            self.nodes[node] = vantage, radius
            self._grow(2 * node, values[away <= radius], depth - 1)
            self._grow(2 * node + 1, values[away >= radius], depth - 1)

    def deal(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and the shards they go to."""
        done, todo = [], [(1, np.arange(len(values)))]
        while todo:
            node, rows = todo.pop()
            if node not in self.nodes:
                done.append((rows, np.full(len(rows), node)))
                continue
            vantage, radius = self.nodes[node]
            away = np.bitwise_count(values[rows] ^ vantage)
            todo += [(2 * node, rows[away <= radius]), (2 * node + 1, rows[away >= radius])]
        return np.concatenate([d[0] for d in done]), np.concatenate([d[1] for d in done])


def _leaf_links(prints: np.ndarray, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join the same fingerprints as all pairs within ``bits`` would, with far fewer rows.

    One fingerprint at a time becomes a centre.  What lies within reach is
    linked to it and set aside after it has been compared with the rest of up
    to twice the distance, which is all it can link to.
    """
    links, rest = [], prints
    while len(rest) > LEAF:
        away = np.bitwise_count(rest ^ rest[0])
        near, outer = rest[away <= bits], rest[(away > bits) & (away <= 2 * bits)]
        links.append((near[1:], np.full(len(near) - 1, rest[0])))
        for low in range(0, len(near), LEAF):
            for far in range(0, len(outer), 1 << 14):
                close = np.bitwise_count(near[low : low + LEAF, None] ^ outer[None, far : far + (1 << 14)]) <= bits
                linked = np.flatnonzero(close.any(0))
                links.append((outer[far + linked], near[low + close[:, linked].argmax(0)]))
        rest = rest[away > bits]
    close = np.bitwise_count(rest[:, None] ^ rest[None, :]) <= bits
    label = np.arange(len(rest))
    while True:  # the smallest row number reachable, by its links' numbers
        lower = np.where(close, label[None, :], len(rest)).min(1, initial=len(rest))
        if (lower == label).all():
            break
        label = lower
    moved = np.flatnonzero(label != np.arange(len(rest)))
    return [*links, (rest[moved], rest[label[moved]])]


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link each fingerprint straight to the smallest one that it is connected to."""
    nodes, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    left, right = at[: len(a)], at[len(a) :]
    label = np.arange(len(nodes))
    while True:
        lower = label.copy()
        least = np.minimum(label[left], label[right])
        for end in (left, right, label[left], label[right]):
            np.minimum.at(lower, end, least)
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]


def shard_links(prints: np.ndarray, shift: int, bits: int, width: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect fingerprints which agree in the ``width`` bits at ``shift`` but for one, fewer than there are fingerprints."""
    links, todo = [], [prints]
    while todo:
        some = todo.pop()
        if len(some) > LEAF:
            bands = band_of(some, shift, width)
            away, radius = _split(bands, bands[len(bands) // 2])
            inner, outer = some[away <= radius], some[away >= radius]
            if max(len(inner), len(outer)) < 0.95 * len(some):
                todo += [inner, outer]
                continue
        links += _leaf_links(some, bits)
    return _spanning(np.concatenate([a for a, _ in links]), np.concatenate([b for _, b in links]))


def fingerprint_links(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``bits`` bits of one another.

    ``prints`` holds distinct fingerprints in the column ``print``.  The links
    have the connected components of the full set of pairs but are not all of
    its pairs, so a large group costs as many links as it has members.
    """
    if bits >= 8:
        raise ValueError("bands for eight or more differing bits would be too short to tell fingerprints apart")
    bands = bands_for(bits)
    rows = prints.count()
    depth = max(3, int(np.ceil(np.log2(max(rows, 1) / SHARD_ROWS))) + 1)
    sample = np.array([r[0] for r in prints.orderBy(F.xxhash64("print"), "print").limit(SAMPLE).collect()], np.int64).view(np.uint64)
    trees = [Shards(band_of(sample, *band), depth) for band in bands]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["print"].to_numpy(zero_copy_only=False)
            for band, tree in enumerate(trees):
                at, shard = tree.deal(band_of(values.view(np.uint64), *bands[band]))
                yield pa.RecordBatch.from_arrays([pa.array(values[at]), pa.array(shard * len(bands) + band)], ["print", "shard"])

    def link(key: tuple[int], group: pd.DataFrame) -> pd.DataFrame:
        shift, width = bands[key[0] % len(bands)]
        a, b = shard_links(np.sort(group["print"].to_numpy().view(np.uint64)), shift, bits, width)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = prints.select("print").mapInArrow(deal, "print long, shard long")
    return dealt.groupBy("shard").applyInPandas(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, bits: int = MAX_BITS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint and group of every document.

    Returns the id, ``print`` (the fingerprint as a signed number) and
    ``component_id``, the smallest id among all documents that can be reached
    over links of at most ``bits`` differing bits.  Null, empty and blank texts
    have the fingerprint 0 and are linked like any other.  Rows without an id
    keep their fingerprint and count towards no smallest id.
    """
    prints = docs.select(F.col(id_column).alias("id"), simhash(F.col(text_column), shingle).alias("print")).checkpoint()
    nodes = prints.groupBy("print").agg(F.min("id").alias("first_id")).checkpoint()
    groups = connected_components(fingerprint_links(nodes, bits))
    joined = nodes.join(groups, nodes["print"] == groups["node"], "left")
    joined = joined.select("print", "first_id", F.coalesce("component", "print").alias("component"))
    least = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = joined.join(least, "component").select("print", "component_id")
    return prints.join(members, "print").select(F.col("id").alias(id_column), "print", "component_id")


def near_duplicate_report(docs: DataFrame, **options) -> DataFrame:
    """:func:`near_duplicates` with the fingerprint as 16 hexadecimal digits."""
    groups = near_duplicates(docs, **options)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id; all columns stay.

    A row number decides between equal ids, so a document that was loaded twice
    stays once.  Rows without an id come after all others of their group.  The
    numbers are written to the shared folder with the documents, as they could
    change if the documents were read again.
    """
    row, order = "row of the document", "order of the document"
    path = fresh_path(docs.sparkSession, "numbered-documents")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    numbered = docs.sparkSession.read.parquet(path)
    place = F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), F.col(row).alias("row"))
    groups = near_duplicates(numbered.withColumn(order, place), id_column=order, **options)
    dropped = groups.where(F.col(order)["row"] != F.col("component_id")["row"]).select(F.col(order)["row"].alias(row))
    return numbered.join(dropped, row, "left_anti").drop(row)
