from collections import Counter

from meterwise.llm import licenses
from tests.llm.test_decontamination import plain_words

PHRASES = [licenses.Template("cc-by", "cc by", True), licenses.Template("gpl", "general public license", True)]


def test_phrases_are_found_wherever_they_stand(make_docs):
    rows = [
        (1, "CC BY-NC, cc  by; cc/by"),
        (2, "GNU General Public License general public license"),
        (3, "general public. A license"),
        (4, None),
        (5, ""),
        (6, "cc cc by by"),
        (6, "cc cc by by"),
        (None, "cc by"),
        (7, "word " * 20_000 + "cc by"),
    ]
    expected = Counter()
    for doc_id, text in rows:
        words = plain_words(text)
        wanted = [t.text.split() for t in PHRASES]
        places = [(n, s, s + len(w)) for n, w in enumerate(wanted) for s in range(len(words)) if words[s : s + len(w)] == w]
        expected[doc_id, len(words), tuple(places)] += 1
    found = licenses.find_licenses(make_docs(rows), PHRASES).collect()
    assert Counter((r.doc_id, r.n_words, tuple((p.template, p.start, p.end) for p in r.places)) for r in found) == expected


def test_changed_notices_count_and_mere_likeness_does_not(make_docs):
    notice = licenses.NOTICES[1].text.split()
    rows = [
        (1, "Copyright. " + " ".join([*notice[:12], "gladly", *notice[12:]]) + " End."),
        (2, " ".join(notice[:9]) + " to enter the building"),
        (3, "permission is needed to deal in the software business"),
    ]
    found = {r.doc_id: [licenses.NOTICES[p.template].label for p in r.places] for r in licenses.find_licenses(make_docs(rows), licenses.NOTICES).collect()}
    assert found == {1: ["mit"], 2: [], 3: []}


def test_separate_changes_leave_a_notice_found(make_docs):
    notice = licenses.NOTICES[1].text.split()
    notice[9], notice[19] = "every", "papers"
    rows = [
        (1, "Copyright. " + " ".join(notice) + " End."),
        (2, "Licensed under the Apache License 2.0"),
        (3, "It is released under an MIT License. Released under the MIT License"),
        (4, "Released under the BSD License"),
        (5, "Licensed under the Mozilla License, Version 2.0"),
    ]
    found = {r.doc_id: [(licenses.NOTICES[p.template].label, p.start, p.end) for p in r.places] for r in licenses.find_licenses(make_docs(rows), licenses.NOTICES).collect()}
    size = len(plain_words(" ".join(notice)))
    assert found == {1: [("mit", 1, 1 + size)], 2: [("apache-2.0", 0, 7)], 3: [("mit", 2, 7), ("mit", 7, 12)], 4: [], 5: []}


def test_no_documents(make_docs):
    assert licenses.find_licenses(make_docs([]), PHRASES).count() == 0
