import re
from collections import Counter

import pytest

from meterwise.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plainly_found(rows, items, size):
    windows = {}
    for item_id, text in items:
        words = plain_words(text)
        if words and item_id is not None:
            for s in range(max(1, len(words) - size + 1)):
                windows.setdefault(tuple(words[s : s + size]), set()).add(str(item_id))
    for doc_id, text in rows:
        words, hits, found = plain_words(text), set(), set()
        for window, own in windows.items():
            for s in range(len(words) - len(window) + 1):
                if tuple(words[s : s + len(window)]) == window:
                    hits.update(range(s, s + len(window)))
                    found |= own
        yield doc_id, len(words), tuple(sorted(hits)), tuple(sorted(found))


@pytest.mark.parametrize("bits", [1 << 22, 1 << 15], ids=["few false prefixes", "many false prefixes"])
def test_hits_equal_a_search_for_every_window(spark, passages, make_docs, monkeypatch, bits):
    monkeypatch.setattr(decontamination, "_BITS", (bits, bits))
    items = [(n, t) for n, (_, t) in enumerate(passages[:9])] + [(90, "C, i."), (91, "jkl m"), (92, "..."), (93, None), (None, "ab"), (94, "jkl M!")]
    items += [items[2], (95, items[2][1]), (96, "i jkl m ab c i"), (97, "ab")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_items(make_docs(passages), table, 10).collect()
    assert Counter((r.doc_id, r.n_words, tuple(r.hits), tuple(r["items"])) for r in found) == Counter(plainly_found(passages, items, 10))


def test_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.hits for r in decontamination.find_items(make_docs([(1, "a b")]), none).collect()] == [[]]
    assert decontamination.find_items(make_docs([]), none).count() == 0
