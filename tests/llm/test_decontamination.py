"""Benchmark windows against a search word by word."""

import random
import re

import pyarrow as pa

from riskline.llm.decontamination import BenchmarkSearch, contamination_report, find_benchmark_text, keep_clean
from riskline.llm.texts import text_slices

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_word(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, other in items:
        sought = words(other)
        for part in [sought[i : i + window] for i in range(len(sought) - window + 1)] or [sought] * bool(sought):
            for i in range(len(own) - len(part) + 1):
                if own[i : i + len(part)] == part:
                    hit.update(range(i, i + len(part)))
                    found.add(item)
    return len(own), len(hit), sorted(x for x in found if x is not None)


def test_search_equals_word_by_word():
    draw = random.Random(4)
    text = lambda n: draw.choice([" ", "  ", ". "]).join(draw.choice(["a", "B", "ab", "é", "9", "abc-d", "漢字"]) for _ in range(n))
    for _ in range(150):
        window = draw.choice([2, 3, 10])
        items = [(str(i) if draw.random() < 0.9 else None, text(draw.randint(0, 12))) for i in range(draw.randint(1, 8))] + [("n", None)]
        docs = [text(draw.randint(0, 60)) for _ in range(6)]
        search = BenchmarkSearch(items, window)
        found = [row for _, _, data, offsets in text_slices(pa.array(docs), 50) for row in search.scan(data, offsets)]
        assert [(r["n_words"], sum(s["last"] - s["first"] + 1 for s in r["spans"]), r["items"]) for r in found] == [by_word(d, items, window) for d in docs]


def test_report_over_one_and_several_passes(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"x {passage.upper()}! y", "k"), (2, "clean words", "k"), (3, None, None), (4, "Short item", "k")], "doc_id long, text string, benchmark_text string")
    bench = spark.createDataFrame([(7, passage), (10, passage), (11, "short item"), (None, "y"), (12, None)], "item_id long, text string")
    rows = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in contamination_report(docs, bench).collect()}
    assert rows == {1: (14, 13, 2, True), 2: (2, 0, 0, False), 3: (0, 0, 0, False), 4: (2, 2, 1, True)}
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in contamination_report(docs, bench, pass_bytes=60).collect()} == rows
    assert find_benchmark_text(docs, bench).where("doc_id = 1").first()["benchmark_text"]["items"] == ["10", "7"]
    assert {r.doc_id for r in keep_clean(docs, bench).collect()} == {2, 3}
    assert keep_clean(docs, bench.limit(0)).count() == 4
