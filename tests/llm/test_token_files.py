import os
import random
import tempfile
import zlib

import pyarrow as pa
import pytest
from pyarrow import orc
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterwise.llm import token_files
from meterwise.llm.text import WordResults

END_ID = 1
#: Made-up pieces of text with marks, rare spaces and names of special tokens.
PIECES = ["a", "Foo", "'s", "12", "é", "é", "́", " ", "  ", "　", "\xa0", "\n", "\t", "\x0b", "\x0c", "\x1c", "日本", "🙂", "<|endoftext|>", "İ", "."]


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture
def texts(passages):
    rng = random.Random(4)
    odd = [(1000 + i, "".join(rng.choices(PIECES, k=rng.randint(1, 15)))) for i in range(500)]
    return passages + odd


def checksum(ids):
    return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


def test_round_trip(spark, make_docs, texts, vocabulary_file):
    path = tempfile.mkdtemp(prefix="tokens-") + "/files"
    token_files.write_tokens(make_docs(texts), vocabulary_file, path, END_ID)
    found = token_files.read_tokens(spark, path).withColumn("crc", token_files.ids_crc32("ids")).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(vocabulary_file)
    plain = [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, END_ID]) for i, t in texts]

    def by_id(row):
        return row[0] is not None, row[0] or 0, row[1]

    assert sorted(((r.doc_id, list(r.ids)) for r in found), key=by_id) == sorted(plain, key=by_id)
    assert [r.doc_id for r in found] == [r[0] for r in sorted(plain, key=by_id)]
    total = 0
    for r in found:
        assert (r.start, r.crc) == (total, checksum(r.ids))
        total += len(r.ids)


def test_latin_words_skip_the_steps_before_the_merges(vocabulary_file):
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    rng = random.Random(9)
    # Made-up words of letters in both cases, with accents, digits and all ASCII marks.
    letters = [*map(chr, range(0xC0, 0x180)), *"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" * 8]
    marks = [chr(c) for c in range(0x21, 0x7F) if not chr(c).isalnum()]
    words = {"".join(rng.choices(letters, k=rng.randint(1, 9)) + rng.choices(marks, k=rng.randint(0, 3))) for _ in range(20000)}
    words |= {"".join(rng.choices([*letters[-200:], *marks, "7", "\u0301"], k=rng.randint(1, 6))) for _ in range(5000)}
    words |= {"it's", "'s", "<|endoftext|>", "x<|endoftext|>", "×", "÷a", "ÿ", "ß'"}
    tokenizer, plain = Tokenizer.from_file(vocabulary_file), sorted(words)
    known = token_files._word_ids(vocabulary).of([[w.encode() for w in plain]])
    wanted = tokenizer.encode_batch(plain, add_special_tokens=False)
    assert [known[w.encode()] for w in plain] == [b"".join(i.to_bytes(4, "little") for i in e.ids) for e in wanted]
    column = token_files._encoder(vocabulary)(pa.array(plain))
    assert column.to_pylist() == [e.ids for e in wanted]
    pieces = token_files._piece_ids(vocabulary)
    assert {"éa", "!?"} <= pieces.of([["éa", "!?"]]).keys()


def test_each_different_word_is_looked_up_once(vocabulary_file, texts, monkeypatch):
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    looked_up, of = [], WordResults.of

    def counted(self, texts):
        looked_up.extend(word for words in texts for word in words)
        return of(self, texts)

    monkeypatch.setattr(WordResults, "of", counted)
    # Made-up texts: common words in several spellings, other scripts, nothing but blanks, and bytes that are not UTF-8.
    plain = [t for _, t in texts] * 3 + ["The the THE, " * 500 + "日本 é e\u0301. x2 ÿ!? it's"] * 20 + ["", " \n ", None, "日本"]
    tokenizer = Tokenizer.from_file(vocabulary_file)
    wanted = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, END_ID] for t in plain]
    for kind in (pa.string(), pa.large_string()):
        looked_up.clear()
        assert token_files._text_ids(vocabulary, pa.array(plain, kind), END_ID).to_pylist() == wanted
        assert len(looked_up) == len(set(looked_up))
    broken = pa.array([b"ab\xff cd", b"\xc3"]).view(pa.string())
    wanted = [[*tokenizer.encode(t, add_special_tokens=False).ids, END_ID] for t in ("ab\ufffd cd", "\ufffd")]
    assert token_files._text_ids(vocabulary, broken, END_ID).to_pylist() == wanted
    assert token_files._text_ids(vocabulary, pa.array(["日本", None]), END_ID).to_pylist()[1] == [END_ID]


def test_files_can_be_read_in_parts(spark, make_docs, vocabulary_file):
    path = tempfile.mkdtemp(prefix="tokens-") + "/files"
    docs = [(i, f"word {i} " * 400) for i in range(3000)]
    token_files.write_tokens(make_docs(docs), vocabulary_file, path, END_ID, stripe_bytes=1 << 18)
    assert max(orc.ORCFile(f"{path}/{name}").nstripes for name in os.listdir(path) if name.endswith(".orc")) > 1
    one = token_files.read_tokens(spark, path).where(F.col("doc_id") == 1234)
    assert len(one.first().ids) > 800
    assert "EqualTo(doc_id,1234)" in one._jdf.queryExecution().executedPlan().toString()


def test_no_documents(spark, make_docs, vocabulary_file):
    path = tempfile.mkdtemp(prefix="tokens-") + "/files"
    token_files.write_tokens(make_docs([]), vocabulary_file, path, END_ID)
    assert token_files.read_tokens(spark, path).count() == 0
