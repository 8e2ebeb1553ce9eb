import random

import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: Extra columns whose names the operators use for their own intermediate results.
CLASHING = ("id", "bits", "component", "anchor", "hits", "place", "copy", "found", "rows", "text_key")


@pytest.fixture
def make_docs(spark):
    """Documents from ``(doc_id, text)`` pairs, spread over partitions, with columns that could clash."""

    def make(pairs, parts=3):
        rows = [(i, t, "en", "web", len(t or "")) for i, t in pairs]
        docs = spark.createDataFrame(rows, DOC_SCHEMA).repartition(parts)
        for name in CLASHING:
            docs = docs.withColumn(name, docs.n_chars * 0)
        return docs

    return make


@pytest.fixture
def passages():
    """Made-up texts that share passages of many lengths, with copies and odd rows."""
    rng = random.Random(7)
    words = ["ab", "Ab", "c", "dé", "e-f", "gh1", "日本", "i", "jkl", "m"]
    long = [" ".join(rng.choices(words, k=60)) for _ in range(4)]
    texts = []
    for _ in range(60):
        source = rng.choice(long).split()
        start, size = rng.randrange(40), rng.randint(1, 40)
        own = rng.choices(words, k=rng.randint(0, 30))
        texts.append(rng.choice([" ", "\n", "\t "]).join(own + source[start : start + size] + rng.choices(words, k=3)))
    texts += [None, "", " \n ", "one", texts[0], texts[0], " ", " ".join(["same"] * 50), "x" * 30_000]
    ids = list(range(10, 10 + len(texts)))
    rng.shuffle(ids)
    pairs = list(zip(ids, texts, strict=True))
    return [*pairs, pairs[3], (None, texts[1]), (None, texts[2])]
