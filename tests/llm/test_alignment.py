import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from meterwise.llm import alignment

#: Made-up pieces of text with marks, rare spaces and names of special tokens.
PIECES = ["ab", "Foo", "'s", "123", "é", "é", " ", "   ", "　", "\xa0", "\n", "\t", "\x0b", "\x1c", "日本", "🙂", "<|endoftext|>", "<s>", "<0x0A>", "▁", "ﬁ", "-"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_groups(sizes_a, sizes_b):
    """Cut where the two sides' sums of sizes meet."""
    groups, a, b, total_a, total_b, cut_a, cut_b = [], 0, 0, 0, 0, 0, 0
    while a < len(sizes_a) or b < len(sizes_b):
        if total_a <= total_b:
            total_a, a = total_a + sizes_a[a], a + 1
        else:
            total_b, b = total_b + sizes_b[b], b + 1
        if total_a == total_b:
            groups.append((cut_a, a, cut_b, b))
            cut_a, cut_b = a, b
    return groups


def test_groups_of_random_cuts():
    rng = random.Random(5)
    for _ in range(300):
        total = rng.randint(1, 60)
        sides = [sorted({*rng.choices(range(1, total + 1), k=rng.randint(1, 30)), total}) for _ in range(2)]
        found = alignment.group_ends(*map(np.array, sides))
        groups = plain_groups(*(np.diff([0, *side]).tolist() for side in sides))
        assert found[0].tolist() == [g for g, (a, b, _, _) in enumerate(groups) for _ in range(a, b)]
        assert found[1].tolist() == [g for g, (_, _, a, b) in enumerate(groups) for _ in range(a, b)]


def plain(texts, files):
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    rows, counts = [], Counter()
    for doc_id, text in texts:
        ids_a, pieces_b = a.encode(" " + text, add_special_tokens=False).ids if text else [], b.encode(text or "", out_type=str)
        ids_b = b.encode(text or "")
        # Each character of a byte-level token is one byte.
        sizes_a = [len(a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, pieces_b, strict=True)]
        links, groups = [], []
        if text and b"".join(bytes_b) == f" {text}".encode():
            for first_a, last_a, first_b, last_b in plain_groups(sizes_a, [len(p) for p in bytes_b]):
                own_a, own_b = ids_a[first_a:last_a], ids_b[first_b:last_b]
                groups.append(",".join(map(str, own_a)) + "|" + ",".join(map(str, own_b)))
                links += [(x, y) for x in own_a for y in own_b]
        else:
            ids_a = ids_b = []
        counts.update(set(links))
        rows.append((doc_id, len(ids_a), len(ids_b), len(groups), ";".join(groups), links))
    best = Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    return [(*row, len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links)) for *row, links in rows]


def test_equals_plain_alignment(make_docs, passages, files):
    rng = random.Random(8)
    texts = passages + [(1000 + i, "".join(rng.choices(PIECES, k=rng.randint(1, 15)))) for i in range(600)]
    found = alignment.score_links(alignment.align_tokens(make_docs(texts), *files))
    found = found.select("doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, plain(texts, files)))


def test_no_documents(make_docs, files):
    assert alignment.score_links(alignment.align_tokens(make_docs([]), *files)).count() == 0
