"""Suffix arrays and repeated passages against plain sorting and counting."""

import random
from collections import Counter

import pytest

from riskline.llm import suffix_dedup
from riskline.llm.suffix_groups import suffix_array


def test_suffix_array_equals_sorting():
    draw = random.Random(2)
    for _ in range(2000):
        text = [draw.randint(1, draw.choice([1, 2, 9])) for _ in range(draw.randint(0, 30))] * draw.randint(1, 3)
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def by_counting(rows):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(b[s : s + 200] for _, b in texts for s in range(len(b) - 199))
    out = []
    for i, b in texts:
        gone = set()
        for s in range(len(b) - 199):
            if seen[b[s : s + 200]] > 1:
                gone.update(range(s, s + 200))
        spans = sum(x - 1 not in gone for x in gone)
        out.append((i, len(b), len(gone), spans, bytes(c for x, c in enumerate(b) if x not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("group", [2000, 3])  # with 3, most groups take the way of large ones
def test_removed_passages_equal_counting(spark, monkeypatch, group):
    monkeypatch.setattr(suffix_dedup, "GROUP", group)
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdé") for _ in range(draw.randint(1, 8))) for _ in range(300)]
    prose = lambda n: " ".join(draw.choice(words) for _ in range(n))
    shared = [prose(n) for n in (38, 40, 45, 60, 120)]
    rows = [(i, " ".join(draw.choice([draw.choice(shared), prose(draw.randint(1, 60))]) for _ in range(draw.randint(0, 5)))) for i in range(120)]
    rows += [(900, "ab" * 300), (901, "ab" * 100), (902, "x" * 201), (903, ""), (904, None), rows[5], rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_dedup.remove_repeats(docs).collect()]
    assert sorted(found, key=str) == by_counting(rows)


def test_empty_table(spark):
    assert suffix_dedup.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
