"""Mix overlapping sources to target weights by min-cost flow.

Documents are aggregated by membership pattern, the set of sources they belong
to.  Words flow from patterns through sources to a quota for each source.  A
document's first use is free and each further use costs more than the one
before, so the cheapest flow spreads repetition evenly.  Patterns, not
documents, are the nodes, so the network is as small as the list of sources.
Documents are then drawn in a seeded order until their pattern's flow is met.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REPEATS = 3
SEED = 17
#: Leading bits of a document's seeded hash: words are first summed by these.
BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0).cast("long"))


def capped_targets(sizes: list[int], weights: list[float], repeats: int, total: int) -> list[float]:
    """Share ``total`` by weight, none above ``repeats`` times its own size.

    What a capped source cannot take is shared among the others by weight again.
    """
    targets, free = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(total)
    while free:
        unit = max(left, 0.0) / sum(weights[i] for i in free)
        over = [i for i in free if weights[i] * unit > repeats * sizes[i]]
        for i in over or free:
            targets[i] = float(repeats * sizes[i]) if over else weights[i] * unit
        if not over:
            break
        free -= set(over)
        left -= sum(targets[i] for i in over)
    return targets


class Network:
    """A small flow network with costs; residual edges are kept in pairs."""

    def __init__(self, nodes: int):
        self.out: list[list[int]] = [[] for _ in range(nodes)]
        self.to: list[int] = []
        self.room: list[int] = []
        self.cost: list[int] = []

    def connect(self, a: int, b: int, room: int, cost: int = 0) -> int:
        for start, end, free, price in ((a, b, room, cost), (b, a, 0, -cost)):
            self.out[start].append(len(self.to))
            self.to.append(end)
            self.room.append(free)
            self.cost.append(price)
        return len(self.to) - 2

    def fill(self, start: int, end: int) -> None:
        """Send as much as fits from ``start`` to ``end``, always along a cheapest path."""
        while True:
            price, via, queue = {start: 0}, {}, deque([start])
            while queue:
                node = queue.popleft()
                for edge in self.out[node]:
                    reached, cost = self.to[edge], price[node] + self.cost[edge]
                    if self.room[edge] and cost < price.get(reached, cost + 1):
                        price[reached], via[reached] = cost, edge
                        queue.append(reached)
            if end not in price:
                return
            path, node = [], end
            while node != start:
                path.append(via[node])
                node = self.to[via[node] ^ 1]
            sent = min(self.room[edge] for edge in path)
            for edge in path:
                self.room[edge] -= sent
                self.room[edge ^ 1] += sent


def cheapest_flow(patterns: list[tuple[list[int], int]], quotas: list[int], repeats: int = REPEATS) -> list[int]:
    """Words to draw from each pattern so that the sources' quotas are met at the least repetition.

    ``patterns`` holds each pattern's sources and words.  All words can be used
    once at no cost, again at cost 1 and so on, up to ``repeats`` times.  Quotas
    beyond what the patterns can give are met as far as possible.
    """
    begin, end = len(patterns) + len(quotas), len(patterns) + len(quotas) + 1
    network = Network(end + 1)
    uses = [[network.connect(begin, p, words, again) for again in range(repeats)] for p, (_, words) in enumerate(patterns)]
    for p, (sources, words) in enumerate(patterns):
        for source in sources:
            network.connect(p, len(patterns) + source, words * repeats)
    for source, quota in enumerate(quotas):
        network.connect(len(patterns) + source, end, quota)
    network.fill(begin, end)
    return [sum(network.room[edge ^ 1] for edge in edges) for edges in uses]


def _facts(sources: Column, seed: int, id_column: str, text_column: str) -> Column:
    """What the mix has to know of a document: its pattern of sources, its words and its place in the seeded order."""
    named = F.when(F.size(F.coalesce(sources, F.array())) == 0, F.array(F.lit(None).cast("string"))).otherwise(F.array_sort(F.array_distinct(sources)))
    return F.struct(named.alias("sources"), word_count(F.col(text_column)).alias("size"), F.xxhash64(F.lit(seed), F.col(id_column)).alias("draw"))


def _decisions(sized: DataFrame, repeats: int) -> DataFrame:
    """One row for each pattern of sources: how often all its documents are used, and which are used once more.

    ``sized`` has the columns of :func:`_facts`.  The rows say ``whole`` times
    for all, once more up to ``cut`` in the seeded order and for ``last``.
    Tables with a row for each pattern are broadcast: the driver holds as much.
    """
    bucket = F.shiftright("draw", 64 - BUCKET_BITS)
    totals = sized.groupBy("sources", bucket.alias("bucket")).agg(F.sum("size").alias("size"))
    found = totals.groupBy("sources").agg(F.sum("size").alias("size")).collect()

    found.sort(key=lambda r: [(s is None, s or "") for s in r["sources"]])
    names = sorted({s for r in found for s in r["sources"]}, key=lambda s: (s is None, s or ""))
    place = {s: i for i, s in enumerate(names)}
    patterns = [([place[s] for s in r["sources"]], r["size"]) for r in found]
    sizes = [sum(words for members, words in patterns if i in members) for i in range(len(names))]
    budget = sum(words for _, words in patterns)
    targets = capped_targets(sizes, [1 + i % 3 for i in range(len(names))], repeats, budget)
    drawn = cheapest_flow(patterns, [round(t) for t in targets], repeats)
    plan = [
        (r["sources"], taken // size if size else 0, taken % size if size else 0, sizes[members[0]], targets[members[0]])
        for r, (members, size), taken in zip(found, patterns, drawn)
    ]
    plan = sized.sparkSession.createDataFrame(plan, "of array<string>, whole long, rest long, source_size long, target double")

    # The rest of a pattern's flow goes to documents below a cut in the seeded order: first its bucket, then the draw itself.
    of_pattern = F.col("sources").eqNullSafe(F.col("of"))
    running = Window.partitionBy("of").orderBy("bucket")
    reached = totals.join(F.broadcast(plan), of_pattern).select("of", "bucket", "rest", (F.sum("size").over(running) - F.col("size")).alias("before"), "size")
    border = reached.where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("size") >= F.col("rest"))).select("of", "bucket", "before", "rest")
    near = sized.join(F.broadcast(border), of_pattern & (bucket == F.col("bucket")))
    each = near.groupBy("of", "before", "rest", "draw").agg(F.sum("size").alias("size"))
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("of").orderBy("draw"))
    fits = F.col("upto") <= F.col("rest")
    cuts = each.withColumn("upto", upto).groupBy("of", "before", "rest").agg(F.min("draw").alias("lowest"), F.max(F.when(fits, F.col("draw"))).alias("cut"), F.max(F.when(fits, F.col("upto"))).alias("upto"))
    cuts = cuts.select("of", F.coalesce("cut", F.col("lowest") - 1).alias("cut"), (F.col("rest") - F.coalesce("upto", "before")).alias("gap")).checkpoint()
    # One document more, of all that were not drawn the one nearest in size, closes the gap that is left.
    beyond = sized.join(F.broadcast(cuts), of_pattern).where(F.col("draw") > F.col("cut"))
    miss = F.abs(F.col("size") - F.col("gap"))
    last = beyond.where(miss < F.col("gap")).groupBy("of").agg(F.min(F.struct(miss, "draw"))["draw"].alias("last"))
    cuts = cuts.join(last.withColumnRenamed("of", "last_of"), F.col("of").eqNullSafe(F.col("last_of")), "left").select(F.col("of").alias("cut_of"), "cut", "last")
    return plan.join(cuts, F.col("of").eqNullSafe(F.col("cut_of")), "left").select("of", "whole", "source_size", "target", "cut", "last")


def _copies(facts: Column, decided: Column) -> Column:
    again = (facts["draw"] <= decided["cut"]) | F.coalesce(facts["draw"] == decided["last"], F.lit(False))
    return F.when(facts["size"] > 0, decided["whole"] + F.coalesce(again.cast("long"), F.lit(0))).otherwise(0)


def mix(docs: DataFrame, sources: Column, repeats: int = REPEATS, seed: int = SEED, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How many words a mix takes from each document.

    ``sources`` is an array of the sources that a document belongs to; a null
    array, an empty one and a null element stand for one further source.
    Sources weigh 1, 2, 3, 1, 2, 3 ... by code point, the null one last, and
    share the sum of all sizes; a target above ``repeats`` times its source's
    words is cut there and the excess shared again.

    Returns the id, ``sources``, ``size`` (words), ``copies`` and ``taken``
    (``size * copies``), ``source_size`` and ``target`` (of the first of the
    sources).  Documents come whole, ``repeats`` times at most; each pattern's
    words are as near its flow as one more document can bring them.  Equal ids get equal decisions, and
    reruns agree.  The driver holds one row for each pattern of sources.
    """
    sized = docs.select(F.col(id_column).alias("id"), F.inline(F.array(_facts(sources, seed, id_column, text_column)))).checkpoint()
    decided = _decisions(sized, repeats).select("of", F.struct("whole", "source_size", "target", "cut", "last").alias("decided"))
    joined = sized.join(F.broadcast(decided), F.col("sources").eqNullSafe(F.col("of")))
    mixed = joined.withColumn("copies", _copies(F.struct("size", "draw"), F.col("decided")))
    return mixed.select(F.col("id").alias(id_column), "sources", "size", "decided.source_size", "decided.target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def draw_documents(docs: DataFrame, sources: Column, repeats: int = REPEATS, seed: int = SEED, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that :func:`mix` uses, with all their columns.

    ``copies`` says how often each is used and ``taken`` how many words that
    gives; columns of these names are replaced.  Texts are read where they
    lie and never shuffled.
    """
    facts, decided, pattern = "facts for the mix", "decision of the mix", "pattern in the mix"
    known = docs.withColumn(facts, _facts(sources, seed, id_column, text_column))
    sized = known.select(F.inline(F.array(F.col(facts)))).checkpoint()
    plan = _decisions(sized, repeats).select(F.col("of").alias(pattern), F.struct("whole", "cut", "last").alias(decided))
    joined = known.join(F.broadcast(plan), F.col(facts)["sources"].eqNullSafe(F.col(pattern)))
    copies = _copies(F.col(facts), F.col(decided))
    drawn = joined.where(copies > 0).withColumns({"copies": copies, "taken": F.col(facts)["size"] * copies})
    return drawn.drop(facts, decided, pattern)
