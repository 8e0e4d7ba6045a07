"""Remove long passages that occur more than once anywhere in a corpus.

Every byte is removed that lies in a string of ``LENGTH`` bytes which also starts
elsewhere.  Comparing all strings is spread over a cluster in three steps, each
on far fewer rows than the one before:

1. *Anchors.*  The strings that share the smallest hash among their 32-byte
   pieces are neighbours and make one row, keyed by that piece.  Equal strings
   have equal anchors, so a piece that occurs once settles all its strings.
   Rows that agree in their whole stretch of text are repeats.
2. *Blocks.*  What is left are the edges of repeated passages.  Their strings are
   cut into blocks of 17, keyed by the text that a block's strings have in common.
3. *Suffix arrays.*  In each group of blocks the common text becomes one sign.
   The suffixes of what stands around it are sorted by Lyndon grouping, and equal
   strings become neighbours.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.llm.suffix_groups import suffix_array
from riskline.llm.texts import BACK, BASE, powers, text_slices
from riskline.session import checkpointed

LENGTH = 200
PIECE = 32
REACH = LENGTH - PIECE
BLOCK = 17
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Different blocks of one group that a task sorts; strings of larger groups are counted one by one.
GROUP = 2_000
SLICE = 1 << 20

#: ``place`` packs the first string, the number of strings and the anchor's distance from the first one.
ANCHORS = "doc long, place long, key long, whole long"
BLOCKS = "doc long, first int, strings int, core long, before binary, after binary"


class Hashes:
    """Hashes of any stretch of a text, from running sums."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(BASE, len(data)), powers(BACK, len(data))
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1])))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        mixed = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX
        return mixed ^ (mixed >> np.uint64(32))


def _least_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """Smallest of each ``reach`` neighbouring values."""
    pad = -len(values) % reach
    rows = np.concatenate((values, np.full(pad, np.iinfo(values.dtype).max, values.dtype))).reshape(-1, reach)
    upto = np.minimum.accumulate(rows, axis=1).reshape(-1)
    onward = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    count = len(values) - reach + 1
    return np.minimum(onward[:count], upto[reach - 1 : reach - 1 + count])


def anchors(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of neighbouring strings with one anchor: text number, first string, strings, anchor, key and hash of the whole run."""
    names = ("text", "first", "strings", "anchor", "key", "whole")
    if len(data) < LENGTH:
        return {n: np.zeros(0, np.int64) for n in names}
    hashes = Hashes(data)
    at = np.arange(len(data) - PIECE + 1)
    keys = hashes.of(at, at + PIECE)
    least = (_least_in_reach((keys & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64), REACH + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    valid = np.arange(len(least)) + LENGTH <= offsets[text + 1]
    starts = np.flatnonzero(valid)
    least, text = least[starts], text[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    heads = np.flatnonzero(new)
    strings = np.diff(np.append(heads, len(starts)))
    first, least, text = starts[heads], least[heads], text[heads]
    whole = hashes.of(first, first + strings - 1 + LENGTH) + ((least - first).astype(np.uint64) << np.uint64(20)) * MIX
    return dict(zip(names, (text, first - offsets[text], strings, least - offsets[text], keys[least].view(np.int64), whole.view(np.int64))))


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs = batch["doc"].to_numpy()
        for low, _, data, offsets in text_slices(batch["text"], SLICE):
            found = anchors(data, offsets)
            place = (found["first"] << 16) | (found["strings"] << 8) | (found["anchor"] - found["first"])
            columns = docs[low + found["text"]], place, found["key"], found["whole"]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc", "place", "key", "whole"])


def packed(text: Column) -> Column:
    """Texts compressed for a shuffle, which moves them whole."""

    @F.arrow_udf("binary")
    def pack(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from zstandard import ZstdCompressor

        packer = ZstdCompressor(level=1)
        for batch in texts:
            yield pa.array([packer.compress((t or "").encode("utf-8", "surrogatepass")) for t in batch.to_pylist()], pa.binary())

    return pack(text)


def _unpacked(text: bytes) -> bytes:
    from zstandard import ZstdDecompressor

    return ZstdDecompressor().decompress(text)


def _cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of strings around open anchors, with the text on both sides of what they share."""
    core_length = LENGTH - BLOCK + 1
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            text = _unpacked(row["packed"])
            for place in row["places"]:
                first = place >> 16
                last, anchor = first + (place >> 8 & 255) - 1, first + (place & 255)
                for number in range((anchor - last) // BLOCK, (anchor - first) // BLOCK + 1):
                    core = anchor - number * BLOCK
                    begin, end = max(first, core - BLOCK + 1), min(last, core)
                    shared = text[core : core - BLOCK + 1 + LENGTH]
                    key = hashlib.blake2b(shared, digest_size=8, key=number.to_bytes(2, "little")).digest()
                    rows.append((row["doc"], begin, end - begin + 1, int.from_bytes(key, "little", signed=True), text[begin:core], text[core + core_length : end + LENGTH]))
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
        columns = list(zip(*rows)) or [()] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc", "first", "strings", "core", "before", "after"])


def repeated_strings(blocks: list[tuple[int, bytes, bytes]]) -> list[int]:
    """For each block (group, text before and after what the group shares) the strings that another has too.

    Bit ``i`` stands for the string that begins ``i`` bytes before the shared
    text.  The shared text of each group is one sign above 256.
    """
    text, owner, groups = [], {}, {}
    for number, (group, before, after) in enumerate(blocks):
        sign = groups.setdefault(group, 257 + len(groups))
        for i in range(max(0, BLOCK - 1 - len(after)), len(before) + 1):
            owner[len(text) + len(before) - i] = number, i
        text += [b + 1 for b in before] + [sign] + [b + 1 for b in after] + [1]  # texts hold no zero byte in UTF-8 but NUL, which only ends more runs
    found = [0] * len(blocks)
    last = None
    for start in suffix_array(text):
        if start in owner:
            same = text[start : start + BLOCK]
            if last is not None and same == last[1]:
                for number, i in (owner[last[0]], owner[start]):
                    found[number] |= 1 << i
            last = start, same
    return found


def _sort_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the blocks of several groups at a time; the rows of one group are neighbours."""
    held: dict[int, list[tuple[bytes, bytes]]] = defaultdict(list)

    def result() -> pa.RecordBatch:
        blocks = [(core, a, b) for core, some in held.items() for a, b in some]
        masks = repeated_strings(blocks)
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array([b[0] for b in blocks], pa.int64()), pa.array([b[1] for b in blocks], pa.binary()), pa.array([b[2] for b in blocks], pa.binary()), pa.array(masks, pa.int32())], ["core", "before", "after", "mask"])

    size = 0
    for batch in batches:
        for core, before, after in zip(*(batch[c].to_pylist() for c in ("core", "before", "after"))):
            if size >= GROUP and core not in held:
                yield result()
                size = 0
            held[core].append((before, after))
            size += 1
    if held:
        yield result()


def _masks(blocks: DataFrame) -> DataFrame:
    """The repeated strings of every distinct block whose shared text occurs in others."""
    distinct = blocks.groupBy("core", "before", "after").agg(F.count("*").alias("copies"))
    groups = distinct.groupBy("core").agg(F.count("*").alias("kinds"))
    several = distinct.join(groups.where("kinds > 1"), "core")
    small = several.where(F.col("kinds") <= GROUP).select("core", "before", "after")
    sorted_ = small.repartition("core").sortWithinPartitions("core").mapInArrow(_sort_groups, "core long, before binary, after binary, mask int")

    offset = F.explode(F.sequence(F.greatest(F.lit(0), F.lit(BLOCK - 1) - F.length("after")), F.length("before")))
    each = several.where(F.col("kinds") > GROUP).select("core", "before", "after", offset.alias("i"))
    string = F.struct("core", "i", F.expr("right(hex(before), 2 * i)").alias("a"), F.expr(f"left(hex(after), 2 * ({BLOCK - 1} - i))").alias("b"))
    each = each.withColumn("string", F.xxhash64(string))
    again = each.groupBy("core", "string").agg(F.count("*").alias("n")).where("n > 1")
    counted = each.join(again, ["core", "string"]).groupBy("core", "before", "after").agg(F.sum(F.expr("shiftleft(1, i)")).cast("int").alias("mask"))

    every = F.lit((1 << BLOCK) - 1)
    copied = distinct.where("copies > 1").select("core", "before", "after", every.alias("mask"))
    return copied.union(sorted_).union(counted).where("mask > 0").groupBy("core", "before", "after").agg(F.bit_or("mask").alias("mask"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Where repeated strings begin: ``doc``, ``first`` string and number of ``strings`` in a row.

    ``docs`` has ``text`` and ``doc``, a number for each id and text; rows that
    share it count as several documents.
    """
    runs = docs.select("doc", "text").mapInArrow(_find_anchors, ANCHORS)
    keys = runs.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1").select("key")
    known = checkpointed(runs.join(keys, "key", "left_semi"))  # the anchors are found twice, which takes less than keeping them
    wholes = known.groupBy("key", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "place")).alias("one"))
    kinds = wholes.groupBy("key").agg(F.count("*").alias("kinds"))
    copied = known.join(wholes.where("copies > 1").select("key", "whole"), ["key", "whole"], "left_semi")
    full = copied.select("doc", F.shiftright("place", 16).cast("int").alias("first"), F.shiftright("place", 8).bitwiseAND(255).cast("int").alias("strings"))
    # Of equal runs one stands for all when they are compared with others.
    standing = wholes.join(kinds.where("kinds > 1"), "key").select("one.doc", "one.place")
    texts = docs.select("doc", packed(F.col("text")).alias("packed")).join(standing.groupBy("doc").agg(F.collect_set("place").alias("places")), "doc")
    blocks = checkpointed(texts.select("doc", "packed", "places").mapInArrow(_cut_blocks, BLOCKS))
    hits = blocks.join(_masks(blocks), ["core", "before", "after"])
    bits = F.filter(F.sequence(F.lit(0), F.lit(BLOCK - 1)), lambda i: F.col("mask").bitwiseAND(F.call_function("shiftleft", F.lit(1), i)) != 0)
    core = F.col("first") + F.length("before")
    within = lambda start: (start >= F.col("first")) & (start < F.col("first") + F.col("strings"))
    single = hits.select("doc", F.explode(F.filter(F.transform(bits, lambda i: core - i), within)).alias("first"), F.lit(1).alias("strings"))
    return full.union(single)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "n_bytes", "n_removed", "n_spans", "kept"]
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            text = _unpacked(row["packed"])
            kept, at, removed, spans, end = [], 0, 0, 0, -1
            for span in sorted(row["spans"] or [], key=lambda s: s["first"]):
                begin, stop = span["first"], span["first"] + span["strings"] - 1 + LENGTH
                if begin > end:
                    kept.append(text[at:begin])
                    spans += 1
                removed += max(0, stop - max(begin, end))
                at = end = max(end, stop)
            kept.append(text[at:])
            rows.append((row["id"], len(text), removed, spans, b"".join(kept)))
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 4 + [pa.binary()])], names)


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document without the passages that occur elsewhere in the corpus.

    Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (separate removed
    passages) and ``kept``, the bytes that stay.  These may end within a
    character where a passage does.  Null texts are empty; texts of fewer than
    200 bytes lose nothing.  All copies of a passage go, the first one too.
    """
    plain = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    plain = plain.withColumn("doc", F.xxhash64("id", "text"))
    spans = checkpointed(repeated_spans(plain).groupBy("doc").agg(F.collect_set(F.struct("first", "strings")).alias("spans")))
    joined = plain.select("id", "doc", packed(F.col("text")).alias("packed")).join(spans, "doc", "left").select("id", "packed", "spans")
    return joined.mapInArrow(_cut_out, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_column)


def repeat_report(docs: DataFrame) -> DataFrame:
    """:func:`remove_repeats` with a digest in place of the bytes kept."""
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
