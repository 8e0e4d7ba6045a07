"""Language of web pages by Bayesian fusion of several kinds of evidence.

Three sources speak for a page's language: the likelihood of its visible text
under character n-gram profiles, the language that its markup declares, and a
prior for its host.  Host priors are grouped sums over what text and markup say
of the host's other pages, smoothed towards those of the address suffix, which
are smoothed towards those of all pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.llm.texts import join_words, text_slices, word_table

BITS = 16
#: Texts that each language's profile is learnt from, about, in so many parts.
PROFILE_ROWS, PROFILE_TASKS = 8_000, 2
#: n-grams in one text overlap and are far from independent: at most so many count in full.
EFFECTIVE_GRAMS = 40.0
DECLARED_RIGHT = 0.9
#: Pages' worth of weight that a host gives to its suffix's prior, and a suffix to the overall one.
SMOOTHING = 4.0
WORDS = word_table(bytes(b for b in range(128) if not chr(b).isalpha()))
HIDDEN = re.compile(r"<!--.*?-->|<(script|style|template|noscript)\b.*?</\1\s*>|<[^>]*>", re.S | re.I)

#: Parts of a page in which a tag is not markup, for Spark's regular expressions.
UNREAD = r"(?is)<!--.*?-->|<(script|style|template|noscript)\b.*?</\1\s*>"


def visible_text(page: str | None) -> str:
    """What a reader sees: no comments, scripts, styles or tags."""
    return html.unescape(HIDDEN.sub(" ", page or ""))


def gram_slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table slots of all four-byte sequences of the texts' words, and the texts' offsets in them."""
    joined, starts, _, words = join_words(data, offsets, WORDS)
    ends = np.append(starts, len(joined))[words] - 1
    ends[-1] = len(joined) - 1
    padded = np.concatenate((joined, np.zeros(3, np.uint8))).astype(np.uint32)
    grams = padded[:-3] | padded[1:-2] << 8 | padded[2:-1] << 16 | padded[3:] << 24
    slots = (grams * np.uint32(2654435761)) >> np.uint32(32 - BITS)
    return slots.astype(np.int64), np.clip(ends, 0, len(joined))


def learn_profiles(texts: DataFrame, rows: int = PROFILE_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probabilities of their n-grams.

    ``texts`` has ``lang`` and ``text``.  A seeded share of about ``rows``
    different texts is read for each language, all of them where there are
    fewer, so rare languages stay known in large tables.  Null languages teach
    nothing.
    """
    known = texts.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("lang", "text")
    sizes = known.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("size"))
    shares = sizes.select("lang", (F.lit(float(rows)) / F.col("size")).alias("share"))
    place = F.xxhash64("text") / F.lit(2.0**64) + 0.5  # from 0 to 1
    sample = known.join(F.broadcast(shares), "lang").where(place <= F.col("share")).select("lang", "text").distinct()

    def count(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(1 << BITS, np.int64)
        for _, _, data, offsets in text_slices(pa.array(group["text"], pa.string())):
            slots, ends = gram_slots(data, offsets)
            total += np.bincount(slots[ends[0] : ends[-1]], minlength=1 << BITS)
        return pd.DataFrame({"lang": [key[0]], "counts": [total.tobytes()]})

    counted = sample.groupBy("lang", F.pmod(F.xxhash64("text"), F.lit(PROFILE_TASKS))).applyInPandas(count, "lang string, counts binary")
    sums: dict[str, np.ndarray] = {}
    for row in counted.collect():
        sums[row["lang"]] = sums.get(row["lang"], 0) + np.frombuffer(row["counts"], np.int64)
    langs = sorted(sums)
    table = np.array([np.log((sums[x] + 0.5) / (sums[x].sum() + 0.5 * (1 << BITS))) for x in langs], np.float32)
    return langs, table.reshape(len(langs), 1 << BITS)


def language_sums(profiles: np.ndarray, slots: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Each text's sum over its n-grams for every language, one language at a time to bound memory."""
    found = np.empty((len(ends) - 1, len(profiles)))
    for lang, profile in enumerate(profiles):
        sums = np.concatenate(([0.0], np.cumsum(profile[slots], dtype=np.float64)))
        found[:, lang] = sums[ends[1:]] - sums[ends[:-1]]
    return found


def text_evidence(page: Column, table: np.ndarray) -> Column:
    """Log-likelihood of a page's visible text for each language, 0 for all if it has none."""
    packed, langs = table.tobytes(), len(table)

    @F.arrow_udf("array<double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        profiles = np.frombuffer(packed, np.float32).reshape(langs, -1)
        for batch in batches:
            rows = [np.zeros((0, langs))]
            for low, high, _, _ in text_slices(batch):
                for _, _, data, offsets in text_slices(pa.array([visible_text(t) for t in batch[low:high].to_pylist()], pa.large_string())):
                    slots, ends = gram_slots(data, offsets)
                    grams = np.diff(ends)[:, None]
                    rows.append(language_sums(profiles, slots, ends) * np.minimum(1, EFFECTIVE_GRAMS / np.maximum(grams, 1)))
            yield pa.array(list(np.concatenate(rows)), pa.list_(pa.float64()))

    return score.asNondeterministic()(page)


def _normal(logs: Column) -> Column:
    """Probabilities from logarithms."""
    raised = F.transform(F.array(F.array_max(logs)), lambda top: F.transform(logs, lambda x: F.exp(x - top)))[0]
    return F.transform(F.array(raised), lambda r: F.transform(r, lambda x: x / F.aggregate(r, F.lit(0.0), lambda a, b: a + b)))[0]


def identify_languages(pages: DataFrame, texts: DataFrame, rows: int = PROFILE_ROWS) -> DataFrame:
    """The most probable language of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``texts`` has texts of known
    ``lang``.  Returns ``page_id``, ``lang``, ``probability``, ``declared`` (the
    markup's language, null if absent), ``host`` and ``text_lang`` (what the
    text alone says, null without text).  Pages without any evidence get the
    overall most frequent language; with no known languages ``lang`` is null.
    """
    langs, table = learn_profiles(texts, rows)
    if not langs:
        empty = [F.lit(None).cast(kind).alias(name) for name, kind in (("lang", "string"), ("probability", "double"), ("declared", "string"), ("host", "string"), ("text_lang", "string"))]
        return pages.select("page_id", *empty)
    count = len(langs)
    known = F.array(*[F.lit(x) for x in langs])
    shown = F.regexp_replace("html", UNREAD, " ")
    declared = F.lower(F.regexp_extract(shown, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    wrong = float(np.log((1 - DECLARED_RIGHT) / max(count - 1, 1)))
    markup = F.transform(known, lambda x: F.when(~F.array_contains(known, F.col("declared")), 0.0).when(x == F.col("declared"), float(np.log(DECLARED_RIGHT))).otherwise(wrong))
    read = pages.select(
        "page_id", F.nullif(F.coalesce(declared, F.lit("")), F.lit("")).alias("declared"), host.alias("host"), text_evidence(F.col("html"), table).alias("spoken"),
    ).withColumn("declared", F.coalesce("declared", F.lit("")))
    read = read.withColumn("logs", F.zip_with("spoken", markup, lambda a, b: a + b)).withColumn("own", _normal(F.col("logs")))
    read = read.withColumn("suffix", F.substring_index("host", ".", -1)).checkpoint()

    def sums(name: str, *keys: str) -> DataFrame:
        return read.groupBy(*keys).agg(F.array(*[F.sum(F.col("own")[i]) for i in range(count)]).alias(name))

    overall = [float(x) for x in (sums("all").first()["all"] or [])]
    if any(x is None for x in overall) or not overall:
        overall = [0.0] * count
    joined = read.join(sums("by_host", "host"), "host").join(sums("by_suffix", "suffix"), "suffix")

    def smoothed(total: Column, base: Column) -> Column:
        """Shares of the other pages' sums, with ``SMOOTHING`` pages' weight on the level above."""
        others = F.zip_with(total, F.col("own"), lambda a, b: F.greatest(a - b, F.lit(0.0)))
        mass = F.aggregate(others, F.lit(SMOOTHING), lambda a, b: a + b)
        return F.zip_with(others, base, lambda a, b: (a + SMOOTHING * b) / mass)

    even = F.array_repeat(F.lit(1.0 / count), count)
    prior = joined.withColumn("p", smoothed(F.array(*map(F.lit, overall)), even))
    prior = prior.withColumn("p", smoothed(F.col("by_suffix"), F.col("p"))).withColumn("p", smoothed(F.col("by_host"), F.col("p")))
    fused = prior.withColumn("final", _normal(F.zip_with("logs", "p", lambda a, b: a + F.log(b))))
    best = lambda values: F.element_at(known, F.array_position(values, F.array_max(values)).cast("int"))
    return fused.select(
        "page_id", best(F.col("final")).alias("lang"), F.array_max("final").alias("probability"),
        F.nullif("declared", F.lit("")).alias("declared"), F.nullif("host", F.lit("")).alias("host"),
        F.when(F.array_min("spoken") < 0, best(F.col("spoken"))).alias("text_lang"),
    )
