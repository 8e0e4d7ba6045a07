"""Near-duplicate groups and top-k search against brute force."""

import random
import re

import numpy as np
from xxhash import xxh64_intdigest

from riskline.llm.simhash import _leaf_links, bands_for, fingerprints, keep_one_of_each, near_duplicates, shard_links
from riskline.llm.topk import nearest_vectors


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(prints, ids, bits=4):
    label = list(range(len(ids)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if bin(a ^ b).count("1") <= bits and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return {i: min(k for k, x in zip(ids, label) if x == own) for i, own in zip(ids, label)}


def test_groups_equal_brute_force(spark):
    draw = random.Random(5)
    prose = [" ".join(f"w{draw.randint(0, 500)}" for _ in range(150)) for _ in range(20)]
    texts = [draw.choice(prose).replace(f"w{draw.randint(0, 500)}", "X", 1) for _ in range(120)] + [None, "", " \n", "one", "ONE", prose[0]]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, print string")
    found = {r.doc_id: (r["print"] % (1 << 64), r.component_id) for r in near_duplicates(docs).collect()}
    prints = [fingerprint(t) for t in texts]
    expected = groups(prints, list(range(len(texts))))
    assert found == {i: (prints[i], expected[i]) for i in expected}
    assert {r.doc_id for r in keep_one_of_each(docs).collect()} == set(expected.values())
    assert near_duplicates(docs.limit(0)).count() == 0


def test_nul_is_part_of_a_word():
    for text in ("one\0two three four five six", "\0", "a \0 b"):
        data = np.frombuffer(text.encode(), np.uint8)
        assert fingerprints(data, np.array([0, len(data)]), 4).tolist() == [fingerprint(text)]


def test_one_row_stays_of_repeated_and_unnamed_documents(spark):
    draw = random.Random(6)
    a, b, c, d = (" ".join(f"w{draw.randint(0, 500)}" for _ in range(50)) for _ in range(4))
    rows = [(1, a), (1, a), (None, b), (None, b), (None, c), (3, c), (2, c), (2, c), (1, d), (4, d)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string").repartition(4)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(a, 1), (b, None), (c, 2), (d, 1)])
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_links_of_crowded_shards_connect_all_pairs():
    draw = np.random.default_rng(6)
    centre = draw.integers(0, 1 << 62, 3, np.uint64)
    some = np.unique(np.concatenate([c ^ (np.uint64(1) << draw.integers(0, 16, (400, 4), np.uint64)).sum(1) for c in centre]))
    for a, b in (shard_links(some, 48, 4), map(np.concatenate, zip(*_leaf_links(some, 4)))):
        linked = {int(x): {int(x)} for x in some}
        for x, y in zip(a.tolist(), b.tolist()):
            if linked[x] is not linked[y]:
                linked[x] |= linked[y]
                for z in linked[y]:
                    linked[z] = linked[x]
        expected = groups([int(x) for x in some], [int(x) for x in some])
        assert {x: min(s) for x, s in linked.items()} == expected


def test_top_k_equals_brute_force(spark):
    draw = random.Random(7)
    rows = [(i, [round(draw.uniform(-1, 1), 2) for _ in range(8)]) for i in range(400)] + [(500, None), (600, [float("nan")] * 8), (700, [None] + [1.0] * 7), (800, [float("inf")] * 8), (900, rows_tie := [0.5] * 8), (901, rows_tie), (902, rows_tie)]
    found = {(r.query_id, r["rank"], r.vec_id, r.score) for r in nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 1024).astype(int) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v)}
    expected = set()
    for q in (i for i in whole if i % 100 == 0):
        best = sorted(((-int(whole[q] @ v), i) for i, v in whole.items() if i != q))[:10]
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert found == expected
    assert nearest_vectors(spark.createDataFrame([(100, [1.0])], "vec_id long, embedding array<float>")).count() == 0


def test_repeated_ids_count_once_in_searches(spark):
    rows = [(i, [float(i % 37), float(i % 11)]) for i in range(1, 201)]
    schema = "vec_id long, embedding array<float>"
    once = nearest_vectors(spark.createDataFrame(rows, schema)).collect()
    larger = [(i, [v[0], v[1] + 1]) for i, v in rows[:150]]
    again = nearest_vectors(spark.createDataFrame(rows * 2 + larger, schema)).collect()
    assert len(once) == 20 and set(again) == set(once) and len(again) == 20


def test_one_band_differs_in_at_most_one_bit():
    assert bands_for(4) == [(0, 21), (21, 21), (42, 22)]
    draw = random.Random(8)
    for bits in range(8):
        bands = bands_for(bits)
        assert sum(width for _, width in bands) == 64
        for _ in range(200):
            changed = sum(1 << b for b in draw.sample(range(64), bits))
            assert min(bin(changed >> shift & (1 << width) - 1).count("1") for shift, width in bands) <= 1
