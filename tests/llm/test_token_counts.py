"""Token counts against the tokenizer library itself."""

import os
import random

import pytest

from riskline.llm.token_counts import TokenCounter, count_tokens, default_vocabulary

tokenizers = pytest.importorskip("tokenizers")
PARTS = ["'s", "'re", "'", "t", " ", "  ", "\n", "\t", "a", "Hello", "12", "!", "é", "漢", "😀", "===", " the", "<|endoftext|>", "\r", " "]


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return default_vocabulary()


def test_counts_equal_the_library(vocabulary):
    draw = random.Random(1)
    texts = ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 25))) for _ in range(3000)]
    texts += ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(0, 60))) for _ in range(2000)] + ["a" * 5000, "", " "]
    with open(vocabulary, encoding="utf-8") as file:
        counted = TokenCounter(file.read()).count(texts)
    library = tokenizers.Tokenizer.from_file(vocabulary)
    assert counted.tolist() == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_rows_nulls_and_other_columns(spark, vocabulary):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (2, None, None), (3, "", "y"), (None, "word " * 600, "z")], "doc_id long, text string, n_tokens string")
    rows = {(r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, vocabulary).collect()}
    assert rows == {(1, 3, 2, False), (2, 0, 0, False), (3, 0, 0, False), (None, 3000, 601, True)}
    assert count_tokens(docs.limit(0), vocabulary).count() == 0
