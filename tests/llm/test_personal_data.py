import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterwise.llm import personal_data as pd
from meterwise.llm.sequence_model import SequenceTagger

# All addresses and numbers here are made up for the tests.
TEXTS = [
    "write a.b+c@mail-1.example.com, or @x.y@d.example.org; no@dot and a@b.c@d.e",
    "at 10.0.0.255 and 10.0.0.256, 1.2.3.4.5.6.7.8 or 001.02.3.4",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 41111111 11111111, 5",
    "+49 (30) 1234-567. +1 2 +123456789012345678 +1.2.3.4.5.6.7.8",
    "",
    "9" * 3000 + "@" + "a." * 2000,
    "é日本 x@y.zz 𝄞𝄞 1.1.1.1",
]


def plain_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def fits(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return max(map(int, found.split("."))) <= 255
        if kind == "card":
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            return 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if fits(k, m[0])]


@pytest.fixture(scope="module")
def finder():
    return pd.PersonalDataFinder(pd.train_tagger(pd.labelled_examples([], 4000)))


def test_patterns():
    for text in TEXTS:
        assert [tuple(s)[:3] for s in pd.fixed_spans(text)] == plain_spans(text)


def test_gradients_follow_the_likelihood():
    rng = np.random.default_rng(0)
    tagger = SequenceTagger(3, hidden=3)
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    classes, tags = rng.integers(1, 128, (5, 1)), np.array([[0], [1], [1], [0], [2]])

    def loss():
        left, right = tagger._run("left", classes)[1:], tagger._run("right", classes[::-1])[:0:-1]
        scores = (tagger.weights["out"] @ np.concatenate([left, right], 1) + tagger.weights["bias"])[:, :, 0]
        moves = tagger.weights["moves"] + tagger.apart
        paths = np.array(np.meshgrid(*[range(3)] * 5)).reshape(5, -1)
        total = sum(scores[t, paths[t]] for t in range(5)) + sum(moves[paths[t], paths[t + 1]] for t in range(4))
        own = sum(scores[t, tags[t, 0]] for t in range(5)) + sum(moves[tags[t, 0], tags[t + 1, 0]] for t in range(4))
        return np.logaddexp.reduce(total) - own

    for name, gradient in tagger._gradients(classes, tags).items():
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        weight = tagger.weights[name]
        weight[place] += 0.01
        above = loss()
        weight[place] -= 0.02
        below = loss()
        weight[place] += 0.01
        assert gradient[place] == pytest.approx((above - below) / 0.02, rel=0.02, abs=1e-3)


def test_model_finds_held_out_examples(finder):
    examples = pd.labelled_examples([], 400, seed=9)
    right = 0
    for (text, spans), tags in zip(examples, finder.tags([t for t, _ in examples]), strict=True):
        wanted = np.zeros(len(text), np.uint8)
        for tag, start, end in spans:
            wanted[start:end] = tag
        right += np.array_equal(tags, wanted)
    assert right / len(examples) > 0.8


def test_windows_agree_with_one_long_window(finder):
    text = " ".join(t for t, _ in pd.labelled_examples([], 60, seed=3))
    whole = pd.PersonalDataFinder(finder.tagger, window=len(text) + 1)
    windows = pd.PersonalDataFinder(finder.tagger, window=256, margin=64)
    assert np.mean(whole.tags([text])[0] == windows.tags(["short", text, ""])[1]) > 0.99


def test_spans_and_masks_in_documents(finder, make_docs):
    rows = [*enumerate(TEXTS), (None, None), (9, "word " * 20_000 + "x@y.example"), (9, "a"), (9, "a")]
    docs = make_docs(rows).withColumn("spans", pd.personal_spans(F.col("text"), finder))
    found = docs.select("doc_id", "text", "spans", pd.without_spans(F.col("text"), F.col("spans")).alias("masked")).collect()
    assert len(found) == len(rows)
    for row in found:
        assert [(s.kind, s.start, s.end) for s in row.spans if s.fixed] == plain_spans(row.text or "")
    masked = {r.text: r.masked for r in found}
    assert masked[None] is None and masked[""] == "" and masked["a"] == "a"
    assert masked[TEXTS[6]] == "é日本 <email> 𝄞𝄞 <ip>"


def marked(text, *pieces):
    """Spans of a text in which the model marks the given pieces as phones."""
    tags = np.zeros(len(text), np.uint8)
    for piece in pieces:
        tags[text.index(piece) : text.index(piece) + len(piece)] = 1 + pd.KINDS.index("phone")
    return [(s.kind, text[s.start : s.end]) for s in pd.PersonalDataFinder(None)._together(text, tags)]


def test_marked_phones_of_any_area_are_trimmed_to_one_number():
    assert marked("call (415) 555-0199 now", "(415) 555-0199") == [("phone", "(415) 555-0199")]
    assert marked("call 415-555-0199 now", "call 415-555-0199 n") == [("phone", "415-555-0199")]
    assert marked("at 0301/5550199, 2", "0301/5550199, 2") == [("phone", "0301/5550199")]
    assert marked("on 2024-01-02 or 12.50", "2024-01-02", "12.50") == []


def test_phones_directly_before_other_numbers():
    number = "+1 (826) 555-4081"
    assert marked(f"{number} 10.20.30.40") == [("ip", "10.20.30.40"), ("phone", number)]
    assert marked(f"{number} 10.20.30.40", f"{number} 10.20.30.40") == [("ip", "10.20.30.40"), ("phone", number)]
    assert marked(f"{number} 2024-01-02") == [("phone", number)]


def test_windows_that_cannot_matter_are_not_decoded(finder):
    # Made-up addresses and numbers between plain words; some addresses reach over several windows.
    rng = random.Random(3)
    pieces = [t for t, _ in pd.labelled_examples([], 100, seed=5)] + ["a.b-" * n + "x@y.example" for n in (5, 120, 300)]
    texts = [" ".join(rng.choice([rng.choice(pieces), "plain words " * rng.randint(1, 90)]) for _ in range(8)) for _ in range(60)]
    texts += ["", "plain words " * 500, "write to some.one [at] host [dot] example"]
    every = [finder._together(text, tags) for text, tags in zip(texts, finder.tags(texts), strict=True)]
    assert finder.find(texts) == every and any(not s.fixed for spans in every for s in spans)
    # There is no model here, so decoding anything would fail.
    assert pd.PersonalDataFinder(None).find(["plain words " * 500, None, ""]) == [[], [], []]
