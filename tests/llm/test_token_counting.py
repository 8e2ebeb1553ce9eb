import random
from collections import Counter
from functools import cache

from meterwise.llm import token_counting

PIECES = {"▁": -3.0, "▁a": -1.0, "a": -2.0, "b": -2.0, "ab": -2.5, "ba": -2.5, "▁ab": -2.0, "abab": -5.0, "é": -4.0}


def fewest_of_the_best(text, byte_score):
    @cache
    def best(at):
        if at == len(text):
            return 0.0, 0
        ways = []
        for end in range(at + 1, len(text) + 1):
            if text[at:end] in PIECES:
                score, size = best(end)
                ways.append((PIECES[text[at:end]] + score, size - 1))
        if text[at] not in PIECES:
            score, size = best(at + 1)
            spelt = len(text[at].encode())
            ways.append((score + spelt * byte_score, size - spelt))
        return max(ways)

    return -best(0)[1]


def test_counts_equal_a_search_through_all_segmentations():
    rng = random.Random(5)
    words = {"".join(rng.choices("abé日x", k=rng.randint(1, 9))).encode() for _ in range(300)}
    unigram = token_counting.Unigram(PIECES)
    expected = {w: fewest_of_the_best("▁" + w.decode(), unigram.byte_score) for w in words}
    assert unigram.counts(words) == expected


def test_documents(make_docs):
    rows = [(1, None), (2, " \n"), (3, "ab  a\tab"), (3, "ab  a\tab"), (None, "a"), (4, "ab " * 20_000), (5, "ab" * 5_000)]
    found = token_counting.count_tokens(make_docs(rows), PIECES).collect()
    sizes = {(None, 1, 1): 1, (1, 0, 0): 1, (2, 0, 0): 1, (3, 3, 3): 2, (4, 20_000, 20_000): 1}
    assert Counter((r.doc_id, r.n_words, r.n_tokens) for r in found if r.doc_id != 5) == Counter(sizes)
    assert token_counting.count_tokens(make_docs([]), PIECES).count() == 0
