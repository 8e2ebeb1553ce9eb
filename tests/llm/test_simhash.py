import random
from collections import Counter
from itertools import combinations

import xxhash

from meterwise.llm import simhash
from tests.test_components import smallest_reachable


def plain_fingerprint(text, size=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + size]), 42) for i in range(max(1, len(words) - size + 1))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_groups_equal_a_comparison_of_all_pairs(passages, make_docs):
    changed = [(900 + i, (t or "") + " m") for i, (_, t) in enumerate(passages[:20])]
    rows = passages + changed
    prints = [plain_fingerprint(t) for _, t in rows]
    near = [(a, b) for a, b in combinations(sorted(set(prints)), 2) if (a ^ b).bit_count() <= 3]
    group = {p: p for p in prints} | smallest_reachable(near)
    first = {}
    for (doc_id, _), p in zip(rows, prints, strict=True):
        if doc_id is not None:
            first[group[p]] = min(first.get(group[p], doc_id), doc_id)
    expected = Counter((i, f"{p:016x}", first.get(group[p])) for (i, _), p in zip(rows, prints, strict=True))
    found = simhash.near_duplicates(make_docs(rows)).collect()
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in found) == expected


def test_no_documents(make_docs):
    assert simhash.near_duplicates(make_docs([])).count() == 0


def test_masks_cover_every_choice_of_three_bits():
    rng = random.Random(1)
    for masks in (simhash.block_masks(6, 3), simhash.block_masks(16, 3)):
        for _ in range(300):
            flipped = sum(1 << b for b in rng.sample(range(64), 3))
            assert any(flipped & m == 0 for m in masks)


def test_crowded_blocks_lose_no_pair(spark):
    rng = random.Random(2)
    center = rng.getrandbits(63)
    prints = {center ^ sum(1 << b for b in rng.sample(range(62), rng.randint(0, 4))) for _ in range(60)}
    prints |= {rng.getrandbits(63) for _ in range(20)}
    expected = {(a, b) for a, b in combinations(sorted(prints), 2) if (a ^ b).bit_count() <= 3}
    table = spark.createDataFrame([(p,) for p in prints], "bits long")
    for crowded in (3, 1000):
        found = simhash.close_fingerprints(table, crowded=crowded).collect()
        assert {(r.bits, r.other) for r in found} == expected
