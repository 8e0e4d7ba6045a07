"""Groups by shared shingles against brute force."""

import random
import re

import pytest

from riskline.llm import jaccard


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = [shingles(text) for _, text in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and label[i] != label[j] and 100 * len(a & b) >= 80 * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    ids = lambda x: [k for (k, _), own in zip(rows, label) if own == x and k is not None]
    return sorted((k, len(s), min(ids(x), default=None)) for (k, _), s, x in zip(rows, sets, label) if k is not None)


def changed(draw, text, share):
    return " ".join(f"x{draw.randint(0, 9999)}" if draw.random() < share else w for w in text.split(" "))


def corpus(draw, groups, copies):
    rows = []
    passage = " ".join(f"common{i}" for i in range(40))
    for _ in range(groups):
        base = " ".join(f"w{draw.randint(0, 3000)}" for _ in range(draw.randint(3, 150)))
        rows += [changed(draw, base, draw.choice((0, 0.01, 0.02, 0.04))) for _ in range(draw.randint(1, copies))]
        rows += [base + " " + passage]
    return rows


@pytest.mark.parametrize("unit_bytes", [jaccard.UNIT_BYTES, 6_000])
def test_groups_equal_brute_force(spark, unit_bytes):
    draw = random.Random(11)
    large = " ".join(f"v{i}" for i in range(100))
    texts = corpus(draw, 25, 12) + [changed(draw, large, 0.025) for _ in range(150)]
    texts += [None, "", " \n\t", "one", "ONE", "one two", "One\ttwo", "a b c d e", "a b c d e f", "naïve café", "a\0b c"]
    rows = list(enumerate(texts))
    draw.shuffle(rows)
    rows += rows[:5]
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in rows], "doc_id long, text string, key string, region int")
    found = jaccard.similar_documents(docs, unit_bytes=unit_bytes)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_rows_without_id_and_empty_tables(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(None, text), (7, text), (None, "alone"), (None, None)], "doc_id long, text string")
    found = [tuple(r) for r in jaccard.similar_documents(docs).collect()]
    assert sorted(found, key=str) == sorted([(None, 2, 7), (7, 2, 7), (None, 1, None), (None, 0, None)], key=str)
    assert jaccard.similar_documents(docs.limit(0)).count() == 0


def test_regions_hold_every_pair_in_reach():
    import numpy as np
    import pyarrow as pa

    draw = random.Random(12)
    texts = corpus(draw, 30, 20)
    sets = jaccard.Sets(pa.array(texts), 5, 80)
    rows = np.arange(len(texts))
    inside = sets.regions(rows, rows[:: len(rows) // 8])
    assert inside.any(1).all()
    for one in rows:
        for other in rows[sets.linked(one, rows)]:
            assert (inside[one] & inside[other]).any()
