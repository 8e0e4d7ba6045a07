"""Exact groups of documents whose word shingles largely agree, as a join in the metric space of Jaccard distances.

Unrelated documents have no shingle in common, so they all lie at distance 1
from each other and no pivot tells them apart.  What does is a shingle: sets
within the wanted distance share one of the first few shingles of each, in any
fixed order.  So single shingles deal documents out to neighbourhoods, of which
most hold one document and end there.

Within a neighbourhood, documents serve as pivots.  Each other document belongs
to the Voronoi region of its nearest pivot.  If two documents are at most ``r``
apart, the triangle inequality puts either one at most ``2 r`` further from the
other's pivot than from its own, so documents within that window are copied to
the region too.  Regions are split in the same way until they are small, and
pairs in them are compared exactly.  Pairs that other links connect already are
left out, which keeps large groups of copies cheap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from riskline.llm.components import connected_components, join_with_hot_keys
from riskline.llm.texts import BACK, BASE, join_words, powers, text_slices, word_table
from riskline.session import checkpointed

SHINGLE = 5
#: Least similarity of two linked documents, in hundredths.
PERCENT = 80
WORDS = word_table(b" \t\n\v\f\r")
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Regions of more documents are split by pivots before pairs are compared.
LEAF = 64
#: Pivots of one split.
PIVOTS = 8
#: Text, in bytes, of the documents that one task compares.
UNIT_BYTES = 8 << 20
#: Shingles tried beyond those that sets in reach must share one of, in hundredths of the set.
MORE = 15
#: Documents that tell frequent shingles from rare ones, and how many shingles are remembered as frequent.
SAMPLE, FREQUENT = 5_000, 200_000
#: Sets whose keys are few enough to be sent to every task (16 MB of keys).
BROADCAST_SETS = 2_000_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, shingle: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's different shingles, in ascending order, and the texts' offsets in them."""
    joined, starts, ends, words = join_words(data, offsets, WORDS)
    counts = np.diff(words)
    shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    total = np.cumsum(shingles)
    if not shingles.any():
        return np.zeros(0, np.uint64), np.zeros(len(counts) + 1, np.int64)
    owner = np.repeat(np.arange(len(counts)), shingles)
    first = np.arange(total[-1]) + (words[:-1] - (total - shingles))[owner]
    final = np.minimum(first + shingle, words[1:][owner]) - 1
    up, down = powers(BASE, len(joined)), powers(BACK, len(joined))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((joined.astype(np.uint64) + np.uint64(1)) * up[:-1])))
    hashes = (sums[ends[final]] - sums[starts[first]]) * down[starts[first]]
    for shift in (30, 27, 31):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * MIX
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def set_keys(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Two 64-bit numbers that stand for each set; equal sets have equal ones, empty sets have zeros."""
    keys = np.zeros((len(ends) - 1, 2), np.uint64)
    for column, factor in enumerate((MIX, np.uint64(0xD6E8FEB86659FD93))):
        mixed = (hashes ^ (hashes >> np.uint64(32 - column))) * factor
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed ^ (mixed >> np.uint64(29)))))
        keys[:, column] = sums[ends[1:]] - sums[ends[:-1]]
    return keys


def _binary(keys: np.ndarray) -> pa.Array:
    """Pairs of numbers as 16 bytes each."""
    return pa.Array.from_buffers(pa.binary(16), len(keys), [None, pa.py_buffer(np.ascontiguousarray(keys).tobytes())]).cast(pa.binary())


def _tried(n: int, percent: int) -> tuple[int, int]:
    """How many of a set's ``n`` shingles are tried, and how many of those any set in reach must have too.

    Sets in reach share one of the first ``n - least + 1``, where ``least`` is
    what they must have in common.  Trying more asks for as many more, which
    rules out sets that only share a passage.  The second number holds for the
    smallest set in reach, which tries fewer.
    """
    return n - -(-n * percent // 100) + max(1, n * MORE // 100), max(1, n * MORE * percent // 10_000)


def _texts_once(shingle: int) -> Callable:
    """Task over texts: one text for each different set of the task, with the set's keys."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, low, high, keys, new, _, _ in _new_sets(batches, shingle):
            parts = [pa.array(keys[new, 0].view(np.int64)), _binary(keys[new]), texts.slice(low, high - low).take(pa.array(new))]
            yield pa.RecordBatch.from_arrays(parts, ["node", "key", "text"])

    return scan


def _new_sets(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[tuple]:
    """Slices of a task's texts with the numbers of those whose set is not empty and new to the task."""
    seen: set[bytes] = set()
    for batch in batches:
        for low, high, data, offsets in text_slices(batch["text"], 1 << 20):
            hashes, ends = shingle_sets(data, offsets, shingle)
            keys, new = set_keys(hashes, ends), []
            for i, key in enumerate(keys):
                if ends[i + 1] > ends[i] and key.tobytes() not in seen:
                    seen.add(key.tobytes())
                    new.append(i)
            if new:
                yield batch["text"], low, high, keys, new, hashes, ends


def _deal(shingle: int, percent: int, frequent: np.ndarray, places: np.ndarray) -> Callable:
    """Task over texts: a row for each neighbourhood that a set may belong to.

    A set goes by its first shingles, frequent ones last.  The neighbourhoods of
    frequent shingles are known (``places``); those of the others are found by
    bringing equal shingles together.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, keys, new, hashes, ends in _new_sets(batches, shingle):
            at = np.minimum(np.searchsorted(frequent, hashes), max(len(frequent) - 1, 0))
            late = frequent[at] == hashes if len(frequent) else np.zeros(len(hashes), bool)
            rare, known, needs = [], [], []
            for i in new:
                own = np.arange(ends[i], ends[i + 1])
                count, need = _tried(len(own), percent)
                common = late[own]
                rare.append(own[~common][:count])
                known.append(own[common][: count - len(rare[-1])])
                needs.append(need)
            nodes = keys[new, 0].view(np.int64)
            for some, regions in ((rare, None), (known, places)):
                counts, some = [len(part) for part in some], np.concatenate(some)
                there = pa.nulls(len(some), pa.int64()) if regions is None else pa.array(regions[at[some]])
                parts = [pa.array(hashes[some].view(np.int64)), there, pa.array(np.repeat(nodes, counts)), pa.array(np.repeat(needs, counts).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(parts, ["shingle", "region", "node", "need"])

    return scan


def frequent_shingles(texts: DataFrame, shingle: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that different sets among a bounded number of texts share, and a neighbourhood for each.

    They decide in which order shingles are tried and keep common ones out of
    shuffles; the links found are the same without them.
    """
    rows = texts.count()
    some = texts.where(F.rand(7) < min(1.0, SAMPLE / max(rows, 1)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, keys, new, hashes, ends in _new_sets(batches, shingle):
            own = np.concatenate([np.arange(ends[i], ends[i + 1]) for i in new])
            nodes = np.repeat(keys[new, 0], [ends[i + 1] - ends[i] for i in new])
            yield pa.RecordBatch.from_arrays([pa.array(hashes[own].view(np.int64)), pa.array(nodes.view(np.int64))], ["shingle", "node"])

    each = some.mapInArrow(scan, "shingle long, node long").groupBy("shingle")
    counted = each.agg(F.count("*").alias("n"), F.min("node").alias("place"), F.max("node").alias("other")).where("n > 2 and place != other")
    top = counted.orderBy(F.desc("n"), "shingle").limit(FREQUENT).select("shingle", "place").toPandas()
    signs = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(signs)
    return signs[order], top["place"].to_numpy(np.int64)[order]


class Sets:
    """Shingle sets of one task, numbered from 0, that can be compared with each other."""

    def __init__(self, texts: pa.Array, shingle: int, percent: int):
        parts, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, _, data, offsets in text_slices(texts, 1 << 20):
            hashes, ends = shingle_sets(data, offsets, shingle)
            parts.append(hashes)
            sizes.append(np.diff(ends))
        self.percent, self.sizes = percent, np.concatenate(sizes)
        names, self.signs = np.unique(np.concatenate(parts), return_inverse=True)
        self.ends = np.concatenate(([0], np.cumsum(self.sizes)))
        self.marks = np.zeros(len(names), bool)

    def shared(self, one: int, rows: np.ndarray) -> np.ndarray:
        """How many shingles the set ``one`` has in common with each of ``rows``, none of them empty."""
        own = self.signs[self.ends[one] : self.ends[one + 1]]
        self.marks[own] = True
        sizes = self.sizes[rows]
        heads = np.cumsum(sizes) - sizes
        flat = self.signs[np.arange(sizes.sum()) + np.repeat(self.ends[rows] - heads, sizes)]
        found = np.add.reduceat(self.marks[flat], heads, dtype=np.int64)
        self.marks[own] = False
        return found

    def distances(self, one: int, rows: np.ndarray) -> np.ndarray:
        shared = self.shared(one, rows)
        return 1 - shared / (self.sizes[rows] + self.sizes[one] - shared)

    def linked(self, one: int, rows: np.ndarray) -> np.ndarray:
        shared = self.shared(one, rows)
        return 100 * shared >= self.percent * (self.sizes[rows] + self.sizes[one] - shared)

    def regions(self, rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Which pivots' regions each row goes to: that of the nearest one, and those within the window."""
        away = np.stack([self.distances(p, rows) for p in pivots], axis=1)
        return away <= away.min(1, keepdims=True) + 2 * (1 - self.percent / 100) + 1e-9


def region_links(sets: Sets, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all sets in reach of each other; sets of one ``label`` count as connected from the start."""
    a, b, todo = [], [], [np.arange(len(label))]
    label = label.copy()
    while todo:
        rows = todo.pop()
        if len(rows) > LEAF:
            inside = sets.regions(rows, rows[np.linspace(0, len(rows) - 1, PIVOTS).astype(int)])
            if (inside.sum(0).astype(float) ** 2).sum() < 0.8 * len(rows) ** 2:
                todo += [rows[column] for column in inside.T]
                continue
        for place, one in enumerate(rows):
            others = rows[place + 1 :]
            others = others[label[others] != label[one]]
            if len(others):
                for other in others[sets.linked(one, others)]:
                    if label[other] != label[one]:
                        a.append(one)
                        b.append(other)
                        label[label == label[other]] = label[one]
    return np.array(a, np.int64), np.array(b, np.int64)


def _compare(shingle: int, percent: int) -> Callable:
    """Task over one unit of documents: links between their keys."""

    def links(table: pa.Table) -> pa.Table:
        keys = table["key"].combine_chunks()
        settled = table["settled"].to_numpy()
        a, b = region_links(Sets(table["text"], shingle, percent), np.where(settled, -1, np.arange(len(settled))))
        return pa.table({"a": keys.take(pa.array(a)), "b": keys.take(pa.array(b))})

    return links


@F.arrow_udf(LongType())
def _reached(*ties: pa.Array) -> pa.Array:
    """The pivots that the first one is connected with; ``ties`` hold what each pivot shares rows with, as bits."""
    ties = np.stack([t.to_numpy(zero_copy_only=False) for t in ties])
    reached = ties[0]
    for _ in ties:
        for i, own in enumerate(ties):
            reached = np.where(reached >> i & 1, reached | own, reached)
    return pa.array(reached)


def _split_large(rows: DataFrame, sizes: DataFrame, shingle: int, percent: int, unit_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Split neighbourhoods that are too large for one task into units by pivots.

    Returns the units' rows and the links to pivots found on the way.  Rows
    that these links connect with each other are settled: they only meet rows
    that are not, so a large group of copies costs little more than one pass.
    """
    rows = checkpointed(rows.join(sizes.where(F.col("bytes") > unit_bytes), "region"))
    picks = [F.min(F.struct(F.xxhash64("key", F.lit(i)), "key", "text")).alias(f"p{i}") for i in range(PIVOTS)]
    parts = F.ceil(F.col("bytes") / unit_bytes).cast("int")
    chosen = rows.groupBy("region").agg(F.max(parts).alias("parts"), *picks)
    chosen = chosen.select("region", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.posexplode(F.array(*[f"p{i}" for i in range(PIVOTS)])).alias("pivot", "p"))
    chosen = chosen.select("region", "part", "pivot", "p.key", "p.text")
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("key"), parts).cast("int"))

    def measure(there: pa.Table, pivots: pa.Table) -> pa.Table:
        n, pivots = len(there), pivots.sort_by("pivot")
        sets = Sets(pa.concat_arrays([*there["text"].cast(pa.string()).chunks, *pivots["text"].cast(pa.string()).chunks]), shingle, percent)
        everything, at = np.arange(n), np.arange(n, n + len(pivots))
        near = np.stack([sets.linked(p, everything) for p in at], axis=1) if n else np.zeros((0, PIVOTS), bool)
        inside = sets.regions(everything, at) if n else near
        table = there.select(["region", "key", "text"])
        table = table.append_column("near", pa.array((near << np.arange(PIVOTS)).sum(1)))
        return table.append_column("inside", pa.array((inside << np.arange(PIVOTS)).sum(1)))

    schema = "region long, key binary, text string, near long, inside long"
    measured = checkpointed(dealt.groupBy("region", "part").cogroup(chosen.groupBy("region", "part")).applyInArrow(measure, schema))
    bit = lambda column, i: F.col(column).bitwiseAND(F.lit(1 << i)) != 0
    ties = measured.groupBy("region").agg(*[F.bit_or(F.when(bit("near", i), F.col("near"))).alias(f"t{i}") for i in range(PIVOTS)])
    measured = measured.join(ties.select("region", _reached(*[f"t{i}" for i in range(PIVOTS)]).alias("group")), "region")
    measured = measured.withColumn("settled", F.col("near").bitwiseAND(F.col("group")) != 0)
    pivots = chosen.where("part = 0").select("region", "pivot", F.col("key").alias("b"))
    each = F.filter(F.sequence(F.lit(0), F.lit(PIVOTS - 1)), lambda i: F.col("near").bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), i)) != 0)
    links = measured.select("region", F.col("key").alias("a"), F.explode(each).alias("pivot")).join(pivots, ["region", "pivot"]).select("a", "b")

    cells = F.filter(F.sequence(F.lit(0), F.lit(PIVOTS - 1)), lambda i: F.col("inside").bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), i)) != 0)
    celled = measured.select("region", "key", "text", "settled", F.explode(cells).alias("cell"))
    weight = F.sum(F.length("text"))
    blocks = celled.groupBy("region", "cell").agg(
        F.ceil(weight / unit_bytes).alias("all"), F.ceil(F.sum(F.when(~F.col("settled"), F.length("text"))) / unit_bytes).alias("open")
    )
    celled = celled.join(blocks.where("open > 0"), ["region", "cell"])
    own = lambda parts: F.pmod(F.xxhash64("key", F.lit("block")), F.col(parts))
    ones = celled.withColumn("across", own("all")).withColumn("down", F.explode(F.sequence(F.lit(0), F.col("open") - 1)))
    others = celled.where(~F.col("settled")).withColumn("down", own("open")).withColumn("across", F.explode(F.sequence(F.lit(0), F.col("all") - 1)))
    units = ones.unionByName(others).withColumn("unit", F.xxhash64("region", "cell", "across", "down"))
    return units.select("unit", "key", "text", "settled").dropDuplicates(["unit", "key"]), links


def set_links(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT, unit_bytes: int = UNIT_BYTES) -> DataFrame:
    """Links (``a``, ``b``) between keys of shingle sets that connect all sets in reach of each other."""
    texts = docs.select("text")
    dealt = texts.mapInArrow(_deal(shingle, percent, *frequent_shingles(texts, shingle)), "shingle long, region long, node long, need int")
    alone = F.when(F.col("region").isNull(), F.col("shingle")).otherwise(F.xxhash64("shingle", "node"))
    same = Window.partitionBy("met_by")
    met = dealt.withColumn("met_by", alone).withColumn("low", F.min("node").over(same)).withColumn("high", F.max("node").over(same))
    met = met.where("region is not null or low != high").withColumn("region", F.coalesce("region", "low"))
    each = met.groupBy("node").agg(F.count("*").alias("shared"), F.max("need").alias("need"), F.collect_set("region").alias("regions"))
    regions = checkpointed(each.where("shared >= need").select(F.explode("regions").alias("region"), "node"))
    regions = regions.join(regions.groupBy("region").count().where("count > 1").select("region"), "region")
    wanted = checkpointed(regions.select("node").distinct())
    if wanted.count() <= BROADCAST_SETS:  # so that only texts that may have a partner are shuffled
        wanted = F.broadcast(wanted)
    there = texts.mapInArrow(_texts_once(shingle), "node long, key binary, text string")
    there = there.join(wanted, "node", "left_semi").dropDuplicates(["node", "key"])
    rows = checkpointed(regions.join(there, "node").select("region", "key", "text"))
    sizes = rows.groupBy("region").agg(F.sum(F.length("text")).alias("bytes"))
    small = rows.join(sizes.where(F.col("bytes") <= unit_bytes).select("region"), "region")
    units = small.select(F.col("region").alias("unit"), "key", "text", F.lit(False).alias("settled"))
    links = units.groupBy("unit").applyInArrow(_compare(shingle, percent), "a binary, b binary")
    if sizes.where(F.col("bytes") > unit_bytes).limit(1).count():
        units, more = _split_large(rows, sizes, shingle, percent, unit_bytes)
        links = links.union(more).union(units.groupBy("unit").applyInArrow(_compare(shingle, percent), "a binary, b binary"))
    return links


def similar_documents(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT, **options) -> DataFrame:
    """Size of the shingle set and group of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns don't matter.  Words are
    runs of signs other than ASCII white space, and A-Z count as a-z.  A text of
    fewer words than a shingle has its whole word sequence as the only one.  Two
    documents are linked if the shingles that both hold are at least ``percent``
    hundredths of those that either holds.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    that links lead to, the document's own included.  Null, empty and blank
    texts have no shingles and are alone.  Repeated rows come back as often as
    they are there.  Rows without an id are linked but never name a group; a
    group of such rows only has a null ``component_id``.
    """

    @F.arrow_udf("struct<key: binary, n: long>")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            keys, sizes = [np.zeros((0, 2), np.uint64)], [np.zeros(0, np.int64)]
            for _, _, data, offsets in text_slices(batch, 1 << 20):
                hashes, ends = shingle_sets(data, offsets, shingle)
                keys.append(set_keys(hashes, ends))
                sizes.append(np.diff(ends))
            yield pa.StructArray.from_arrays([_binary(np.concatenate(keys)), pa.array(np.concatenate(sizes))], ["key", "n"])

    docs = docs.select("doc_id", "text")
    sets = checkpointed(docs.select("doc_id", describe("text").alias("set")).select("doc_id", "set.*"))
    groups = connected_components(set_links(docs, shingle, percent, **options)).withColumnRenamed("node", "key")
    kinds = sets.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("rows"))
    kinds = checkpointed(kinds.join(groups, "key", "left").withColumn("component", F.coalesce("component", "key")))
    least = kinds.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count("*").alias("kinds"))
    shared = kinds.join(least, "component").where("rows > 1 or kinds > 1").select("key", "rows", "component_id")
    found = join_with_hot_keys(sets, checkpointed(shared), "key")
    own = F.when(F.col("rows").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", F.col("n").alias("n_shingles"), own.alias("component_id"))
