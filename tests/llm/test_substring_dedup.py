from collections import Counter
from itertools import product

from pyspark.sql import functions as F

from meterwise.llm import substring_dedup


def test_cover_aligns_any_two_positions():
    for a, b in product(range(substring_dedup.PERIOD), repeat=2):
        shifts = range(substring_dedup.PERIOD)
        assert any({(a + s) % substring_dedup.PERIOD, (b + s) % substring_dedup.PERIOD} <= set(substring_dedup.COVER) for s in shifts)


def plainly_trimmed(rows, window):
    last = 1 << 63
    docs = [(last if i is None else i, i, t, (t or "").encode().split()) for i, t in rows]
    first = {}
    for key, _, _, words in docs:
        for s in range(len(words) - window + 1):
            run = tuple(words[s : s + window])
            first[run] = min(first.get(run, last), key)
    for key, doc_id, text, words in docs:
        gone = {s + i for s in range(len(words) - window + 1) if first[tuple(words[s : s + window])] < key for i in range(window)}
        if gone:
            yield doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def test_trimmed_texts_equal_a_comparison_of_all_windows(passages, make_docs):
    for window in (13, 7):
        found = substring_dedup.trim_repeats(make_docs(passages), window).drop("text_key")
        assert Counter(map(tuple, found.collect())) == Counter(set(plainly_trimmed(passages, window)))


def test_key_is_the_hash_of_the_given_text(make_docs):
    text = " ".join(f"w{i}" for i in range(20))
    docs = make_docs([(1, text), (2, f"a {text} b")])
    row = substring_dedup.trim_repeats(docs).first()
    assert row.text == "a b"
    assert row.text_key == docs.where("doc_id = 2").select(F.xxhash64("text")).first()[0]


def test_nothing_to_compare(make_docs):
    assert substring_dedup.trim_repeats(make_docs([])).count() == 0
    assert substring_dedup.trim_repeats(make_docs([(1, None), (2, "short")])).count() == 0


def test_texts_without_id_get_only_their_own_anchors(make_docs, monkeypatch):
    texts = [" ".join(f"w{i}-{j}" for j in range(20)) for i in range(30)]
    docs = make_docs([(i, t) for i, t in enumerate(texts)] + [(None, f"{t} end") for t in texts])
    sizes, save = [], substring_dedup.Scratch.save

    def saved(self, df):
        result = save(self, df)
        if "anchors" in df.columns:
            sizes.extend(r[0] for r in result.select(F.size("anchors")).collect())
        return result

    monkeypatch.setattr(substring_dedup.Scratch, "save", saved)
    found = substring_dedup.trim_repeats(docs).collect()
    assert len(found) == 30 and {r.text for r in found} == {"end"}
    assert len(sizes) == 60 and max(sizes) <= 20
