"""The corpus jobs over whole tables, against plain Python."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from meterwise.llm import jobs


@pytest.fixture(scope="module")
def odd_table(odd_dir):
    return lambda name, *columns: pq.read_table(f"{odd_dir}/{name}.parquet", columns=list(columns)).to_pylist()


@pytest.fixture(scope="module")
def texts(odd_table):
    return [(r["doc_id"], r["text"]) for r in odd_table("documents", "doc_id", "text")]


def assert_rows(found, columns, expected):
    assert set(columns) <= set(found.columns)
    assert sorted(map(repr, map(tuple, found.select(*columns).collect()))) == sorted(map(repr, expected))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def usable_vectors(odd_table):
    rows = odd_table("embeddings", "vec_id", "embedding")
    return [(r["vec_id"], r["embedding"]) for r in rows if r["embedding"] is not None and all(x is not None and np.isfinite(x) for x in r["embedding"])]


def test_nearest_vectors(spark, odd_dir, odd_table):
    rows = [(i, np.floor(64 * np.array(v, dtype=float)).astype(int)) for i, v in usable_vectors(odd_table) if i is not None]
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    expected, queries = [], {i: v for i, v in sorted(((i, tuple(v.tolist())) for i, v in rows), reverse=True) if i % 20 == 0}
    for query, own in queries.items():
        scores = vectors @ np.array(own)
        best = sorted((-int(s), int(i)) for s, i in zip(scores, ids, strict=True) if i != query)[:20]
        expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert_rows(jobs.nearest_vectors(spark, odd_dir), ["query_id", "rank", "vec_id", "score"], expected)


def test_document_fingerprints(spark, odd_dir, texts):
    expected = []
    for doc_id, text in texts:
        words = spaced_words(lowered(text))
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs], dtype=np.uint64)
        bits = [int(((hashes >> np.uint64(b)) & np.uint64(1)).sum()) * 2 > len(runs) for b in range(64)]
        expected.append((doc_id, f"{sum(1 << b for b, is_set in enumerate(bits) if is_set):016x}"))
    assert_rows(jobs.document_groups(spark, odd_dir), ["doc_id", "fingerprint"], expected)


def test_kept_passages(spark, odd_dir, texts):
    words, first = [(i, spaced_words(t)) for i, t in texts], {}
    for doc_id, own in words:
        for at in range(len(own) - 12):
            window = tuple(own[at : at + 13])
            first[window] = min(first.get(window, doc_id), doc_id)
    expected = []
    for doc_id, own in words:
        gone = {at + i for at in range(len(own) - 12) if first[tuple(own[at : at + 13])] < doc_id for i in range(13)}
        expected.append((doc_id, len(own), len(gone), sha(" ".join(w for i, w in enumerate(own) if i not in gone))))
    assert_rows(jobs.kept_passages(spark, odd_dir), ["doc_id", "n_words", "n_removed", "kept_sha256"], expected)


def test_benchmark_passages(spark, odd_dir, odd_table, texts):
    windows = defaultdict(set)
    for item in odd_table("benchmark", "item_id", "text"):
        words = plain_words(item["text"])
        for at in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[at : at + 10])].add(str(item["item_id"]))
    sizes, expected = {len(w) for w in windows}, []
    for doc_id, text in texts:
        words, hit, items = plain_words(text), set(), set()
        for size in sizes:
            for at in range(len(words) - size + 1):
                if (found := windows.get(tuple(words[at : at + size]))) is not None:
                    hit.update(range(at, at + size))
                    items |= found
        expected.append((doc_id, len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)))
    assert_rows(jobs.benchmark_passages(spark, odd_dir), ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"], expected)


def test_license_phrases(spark, odd_dir, texts):
    phrases = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
    expected = []
    for doc_id, text in texts:
        words = plain_words(text)
        found = [(at, label) for label, p in phrases.items() for at in range(len(words)) if words[at : at + len(p.split())] == p.split()]
        starts = [at for at, _ in found]
        expected.append((doc_id, len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in found}))))
    assert_rows(jobs.license_notices(spark, odd_dir), ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"], expected)


def test_page_rules(spark, odd_dir, odd_table):
    rules = [("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"), ("net", "/", "block")]
    expected = []
    for page in odd_table("pages", "page_id", "url"):
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", page["url"] or "")
        host, path = (lowered(parts[1]), parts[2]) if parts else ("", "")
        fits = [h + p for h, p, _ in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        expected.append((page["page_id"], host, path, max(fits, key=len, default=None)))
    found = jobs.page_verdicts(spark, odd_dir)
    assert_rows(found, ["page_id", "host", "path", "rule"], expected)
    verdicts = {h + p: verdict for h, p, verdict in rules}
    assert all(r.verdict == verdicts[r.rule] for r in found.where("rule is not null").collect())


def test_whitened_vectors(spark, odd_dir, odd_table):
    rows = usable_vectors(odd_table)
    counts = np.floor(1024 * np.array([v for _, v in rows], dtype=float)).astype(np.int64) + 100_000
    deviations = ((len(rows) * counts - counts.sum(axis=0)) ** 2).sum(axis=1).tolist()
    found = jobs.whitened_vectors(spark, odd_dir)
    expected = [(i, c, len(rows), d) for (i, _), d in zip(rows, deviations, strict=True) for c in range(1, 9)]
    assert_rows(found, ["vec_id", "component", "n", "deviation"], expected)
    variances = np.linalg.eigvalsh(np.cov(counts.T, bias=True))[::-1]
    shares = {r.component: r.explained for r in found.collect()}
    assert [shares[c] for c in range(1, 9)] == pytest.approx((variances / variances.sum())[:8].tolist(), rel=1e-6)
    assert found.first().identity_error < 1e-4


def test_token_index(spark, odd_dir, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = {}
    for doc_id, text in texts:
        encoded[doc_id] = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, jobs.END_ID], "<u4")
    assert len(encoded) == len(texts)
    expected, start = [], 0
    for doc_id in sorted(encoded):
        expected.append((doc_id, start, len(encoded[doc_id]), zlib.crc32(encoded[doc_id])))
        start += len(encoded[doc_id])
    assert_rows(jobs.token_index(spark, odd_dir), ["doc_id", "start", "n_tokens", "ids_crc32"], expected)
