"""Document quality by logistic regression over hashed word n-grams.

A document's features are its words, its pairs of neighbouring words, and
triples of word forms (letter case, digits, signs, and whether a word repeats
the one before).  Each is hashed into one weight table.  Weights are trained
with follow-the-regularised-leader updates on a bounded, seeded sample of
labelled rows, in shards whose weights are averaged; a score is the logistic
function of a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.llm.texts import BACK, BASE, powers, text_slices

BITS = 18
#: Labelled documents that training reads, about.
TRAIN_ROWS = 20_000
#: Training is spread over so many shards at most, of this many rows at least.
SHARDS, SHARD_ROWS = 8, 2_500
EPOCHS = 3
ACCEPT = 0.7
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.02, 0.1
SCALE = 16.0

SPACE, SIGN, DIGIT, LOWER, UPPER = range(5)
KINDS = np.full(256, SIGN, np.uint8)
KINDS[[0, 9, 10, 11, 12, 13, 32]] = SPACE
KINDS[48:58], KINDS[97:123], KINDS[65:91], KINDS[128:] = DIGIT, LOWER, UPPER, LOWER
FOLDED = np.arange(256, dtype=np.uint64)
FOLDED[65:91] += np.uint64(32)
FOLDED += np.uint64(1)

MIX = np.uint64(0x9E3779B97F4A7C15)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table slots of all features of a batch of texts, and the texts' offsets in them."""
    kinds = KINDS[data]
    group = np.minimum(kinds, DIGIT)
    group[kinds > DIGIT] = DIGIT
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = group[1:] != group[:-1]
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    starts, ends = edges[:-1], edges[1:]
    full = group[starts] != SPACE
    starts, ends = starts[full], ends[full]
    words = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), words * 3
    up, down = powers(BASE, len(data)), powers(BACK, len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(FOLDED[data] * up[:-1])))
    hashes = (sums[ends] - sums[starts]) * down[starts] * MIX
    hashes ^= hashes >> np.uint64(32)
    head = np.zeros(len(starts), bool)
    head[words[:-1][words[:-1] < len(starts)]] = True
    before = np.where(head, np.uint64(0), np.roll(hashes, 1))
    upper = np.cumsum(np.concatenate(([0], kinds == UPPER)))
    capitals = np.minimum(upper[ends] - upper[starts], 2)
    form = (kinds[starts] * 3 + capitals) * 2 + (before == hashes)
    form = np.where(group[starts] == SIGN, data[starts].astype(np.int64) + 64, form).astype(np.uint64)
    last = np.where(head, np.uint64(0), np.roll(form, 1))
    forms = form + (last << np.uint64(10)) + (np.where(head, np.uint64(0), np.roll(last, 1)) << np.uint64(20)) + np.uint64(1 << 40)
    pairs = hashes * np.uint64(3) + before * np.uint64(5)
    slots = (np.stack((hashes, pairs, forms), axis=1) * MIX) >> np.uint64(64 - BITS)
    return slots.reshape(-1).astype(np.int64), words * 3


class Leader:
    """Follow-the-regularised-leader state for one table of weights; the last slot is the intercept."""

    def __init__(self) -> None:
        self.z, self.n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= L1, 0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    def learn(self, slots: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(slots)
        slope = (1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label) * values
        self.z[slots] += slope - (np.sqrt(self.n[slots] + slope**2) - np.sqrt(self.n[slots])) / ALPHA * w
        self.n[slots] += slope**2


def _train(shard: pd.DataFrame) -> pd.DataFrame:
    shard = shard.sort_values(["key", "label"], ignore_index=True)
    rows = []
    for low, _, data, offsets in text_slices(pa.array(shard["text"], pa.string())):
        slots, ends = features(data, offsets)
        for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
            used, counts = np.unique(slots[a:b], return_counts=True)
            values = counts * (SCALE / max(b - a, 1))
            rows.append((shard["label"][low + i], np.append(used, 1 << BITS).astype(np.int32), np.append(values, 1.0).astype(np.float32)))
    leader = Leader()
    for _ in range(EPOCHS):
        for label, slots, values in rows:
            leader.learn(slots, values, label)
    return pd.DataFrame({"rows": [len(rows)], "weights": [leader.weights().astype(np.float32).tobytes()]})


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS, label_column: str = "quality") -> np.ndarray:
    """Weights learnt from about ``rows`` labelled documents.

    ``docs`` and ``labels`` share ``doc_id``.  When there are more labelled rows
    than ``rows``, a share of the ids is chosen by hash on both sides before
    they are joined.  Rows without a label or id teach nothing; with no
    labelled rows at all every score is one half.
    """
    labelled = labels.where(F.col(label_column).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label_column).alias("label"))
    there = max(labelled.count(), 1)
    share = min(1.0, rows / there)
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    joined = docs.where(chosen).select("doc_id", "text").join(labelled.where(chosen), "doc_id")
    sample = joined.select(F.xxhash64("doc_id", "text").alias("key"), "label", "text")
    shards = int(np.clip(min(rows, there) // SHARD_ROWS, 1, SHARDS))
    learnt = sample.groupBy(F.pmod("key", F.lit(shards))).applyInPandas(_train, "rows long, weights binary").collect()
    total = sum(r["rows"] for r in learnt)
    average = np.zeros((1 << BITS) + 1, np.float32)
    for r in sorted(learnt, key=lambda r: bytes(r["weights"])):
        average += np.frombuffer(r["weights"], np.float32) * np.float32(r["rows"] / total)
    return average


def score_texts(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probability that each text is of good quality."""
    slots, ends = features(data, offsets)
    sums = np.concatenate(([0.0], np.cumsum(weights[slots], dtype=np.float64)))
    logits = (sums[ends[1:]] - sums[ends[:-1]]) * SCALE / np.maximum(np.diff(ends), 1) + weights[-1]
    return 1 / (1 + np.exp(-np.clip(logits, -35, 35)))


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Score of a text column between 0 and 1; null and empty texts get the intercept's score."""
    packed = weights.tobytes()

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.frombuffer(packed, np.float32)
        for batch in batches:
            parts = [score_texts(data, offsets, table) for _, _, data, offsets in text_slices(batch, 1 << 20)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]))

    return score.asNondeterministic()(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of the ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_report(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT, rows: int = TRAIN_ROWS) -> DataFrame:
    """Score every document with weights learnt from those not held out.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 if the score
    reaches ``accept``), one row for each row of ``docs``.
    """
    weights = train(docs.where(~held_out(F.col("doc_id"))), labels, rows)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= accept).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT, rows: int = TRAIN_ROWS) -> DataFrame:
    """Documents whose score reaches ``accept``; all columns stay."""
    weights = train(docs.where(~held_out(F.col("doc_id"))), labels, rows)
    columns = [docs[c] for c in docs.columns]
    score = "score of this text"
    return docs.select(*columns, quality_score(docs["text"], weights).alias(score)).where(F.col(score) >= accept).drop(score)
