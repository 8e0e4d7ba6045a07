"""Runs of repeated words against brute force."""

import hashlib
import random

import numpy as np

from riskline.llm.periodic_runs import SuffixTree, find_runs, periodic_runs, run_report


def brute(words, least_words=6, least_periods=4):
    found, n = set(), len(words)
    for period in range(1, n // least_periods + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least_words, least_periods * period):
                root = words[start : start + period]
                if not any(period % d == 0 and root == root[:d] * (period // d) for d in range(1, period)):
                    found.add((start, end - start, period))
            start = max(start + 1, end - period + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def samples(draw):
    yield from ([], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 50, list("abababab"), list("xabababay"), list("aabaabaabaabaab"))
    for _ in range(400):
        words = [draw.choice("abcd"[: draw.randint(1, 4)]) for _ in range(draw.randint(0, 40))]
        for _ in range(draw.randint(0, 3)):
            root = [draw.choice("abc") for _ in range(draw.randint(1, 6))]
            words += (root * 9)[: draw.randint(3, 45)] + [draw.choice("abcdefg") for _ in range(draw.randint(0, 12))]
        yield words


def test_runs_equal_brute_force():
    for words in samples(random.Random(3)):
        assert [tuple(r) for r in find_runs(words).tolist()] == brute(words), words


def test_trees_know_how_far_suffixes_agree():
    draw = random.Random(4)
    for _ in range(50):
        text = [draw.randint(1, 3) for _ in range(draw.randint(1, 60))]
        tree = SuffixTree(text)
        suffixes = [[*text[i:], 0] for i in range(len(text) + 1)]
        assert [suffixes[i] for i in np.argsort(tree.rank)] == sorted(suffixes)
        turned = [[-s if s else -9 for s in suffix] for suffix in suffixes]
        assert [turned[i] for i in np.argsort(tree.turned_ranks())] == sorted(turned)
        pairs = [(a, b) for a in range(len(text) + 1) for b in range(a)]
        agree = [next(i for i, (x, y) in enumerate(zip(suffixes[a], suffixes[b])) if x != y) for a, b in pairs]
        assert tree.common(*np.array(pairs).T).tolist() == agree


def test_report(spark):
    texts = [None, "", " \n ", "Go go Go go Go go Go go end", "a a a a a a b b b b b b", "x\0 \x0bx\0 x\0 x\0 x\0\tx\0", "é é é é é é"]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(None, "one", 1), (3, texts[3], 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r.doc_id: tuple(r)[1:] for r in run_report(docs).collect()}
    nothing = (0, None, None, None, None, digest(""))
    assert found[0] == found[1] == found[2] == (*nothing, digest("")) and found[None] == (*nothing, digest("one"))
    assert found[3] == (1, 0, 8, 2, 4000, digest("0,8,2\n"), digest("Go go end"))
    assert found[4] == (2, 0, 6, 1, 6000, digest("0,6,1\n6,6,1\n"), digest("a b"))
    assert found[5][:3] == (1, 0, 6) and found[6][6] == digest("é")
    assert run_report(docs).count() == len(rows) and periodic_runs(docs.limit(0)).count() == 0
