"""Language profiles of rare languages and repeated texts."""

import tracemalloc

import numpy as np

from riskline.llm.languages import BITS, identify_languages, language_sums, learn_profiles


def test_rare_languages_and_copies_in_large_tables(spark):
    common = [("en", f"the house and the garden number {i}") for i in range(2000)]
    rare = [("is", "húsið og garðurinn með trénu"), ("fo", "húsini og urtagarðurin við trænum")]
    texts = spark.createDataFrame(common + rare, "lang string, text string")
    langs, table = learn_profiles(texts, rows=50)
    assert langs == ["en", "fo", "is"]
    copies = spark.createDataFrame([common[0], rare[0]] * 500, texts.schema)
    again, same = learn_profiles(texts.union(copies), rows=50)
    assert again == langs and np.array_equal(same, table)


def test_declared_language_after_long_comments_and_blanks(spark):
    texts = spark.createDataFrame([("en", "the house and the garden"), ("de", "das haus und der garten")], "lang string, text string")
    pages = [(1, "<!-- " + "x" * 5000 + " <html lang=en> -->" + " " * 5000 + "<html lang=de>"), (2, "<html><script>'<html lang=en>'</script>"), (3, "<html lang=en>"), (4, None)]
    found = identify_languages(spark.createDataFrame([(i, None, p) for i, p in pages], "page_id long, url string, html string"), texts)
    assert {r.page_id: r.declared for r in found.collect()} == {1: "de", 2: None, 3: "en", 4: None}


def test_memory_does_not_grow_with_the_number_of_languages():
    profiles = np.random.default_rng(3).random((100, 1 << BITS), np.float32)
    slots = np.random.default_rng(4).integers(0, 1 << BITS, 1 << 20)
    ends = np.array([0, 10, 10, 1 << 20])
    tracemalloc.start()
    found = language_sums(profiles, slots, ends)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64 << 20
    assert np.allclose(found[:, 7], [profiles[7, slots[:10]].sum(), 0, profiles[7, slots[10:]].sum(dtype=float)])
