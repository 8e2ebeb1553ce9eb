import random

import pytest

from meterwise.llm import language

# Made-up languages: words from different syllables.
SYLLABLES = {"aa": "ba ko ri mu ta".split(), "bb": "sch ei nk ung er".split(), "cc": "ça éu oi nt le".split()}


def sentence(lang, rng, words=25):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture
def profiles(spark):
    rng = random.Random(3)
    rows = [(i, sentence(lang, rng), lang) for i in range(60) for lang in SYLLABLES]
    rows += [(None, None, "aa"), (1, "ba", None), (2, "", "aa")]
    return language.learn_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"), size=100)


def test_held_out_texts_are_recognised(profiles):
    rng = random.Random(4)
    trials = [lang for lang in SYLLABLES for _ in range(40)]
    right = sum(profiles.closest(sentence(lang, rng))[0] == lang for lang in trials)
    assert right / len(trials) > 0.95


def test_odd_texts(profiles, make_docs):
    rows = [(1, None), (2, ""), (3, "123 !? 45"), (4, "BAKO, ri"), (4, "BAKO, ri"), (5, "ba ko " * 20_000), (None, "schei")]
    docs = make_docs(rows)
    found = docs.select("doc_id", language.language_of(docs.text, profiles).alias("r")).select("doc_id", "r.lang", "r.score").collect()
    assert sorted((r.doc_id or 0, r.lang) for r in found) == [(0, "bb"), (1, "und"), (2, "und"), (3, "und"), (4, "aa"), (4, "aa"), (5, "aa")]
    assert all(0 <= r.score <= 1 for r in found)


def test_distance_is_the_sum_of_rank_differences():
    known = {"x": [ord("a"), ord("b")], "y": [ord("b"), ord("c")]}
    top = language.most_frequent(*language.ngram_counts("b"), 4)
    own = language.Profiles(known, 4)
    # "b" is first in y and second in x; its runs with a blank are in neither profile.
    apart = {lang: sum(abs(known[lang].index(g) - i) if g in known[lang] else 4 for i, g in enumerate(top)) for lang in known}
    assert own.closest("b") == ("y", 1 - apart["y"] / (4 * len(top)))


def test_without_labels_nothing_is_known(spark):
    none = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert language.learn_profiles(none).closest("text") == ("und", 0.0)
