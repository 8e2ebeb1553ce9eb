"""Token ids of documents in ORC files that training jobs can read in parallel and search by document.

Documents lie in order of their ids. ORC stores runs of whole numbers compactly
and keeps ranges of every column for each stripe and row group, and here also
Bloom filters of the document ids, so a reader that wants some documents skips
the rest. Stripes are read independently of each other.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.llm.text import WordResults

#: ``part`` numbers the files in document order; ``stop`` counts a file's ids up to and including the row.
TOKEN_SCHEMA = "doc_id long, part int, stop long, ids array<int>"
_ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    # Long documents fill a stripe within a few hundred rows.
    "orc.rows.between.memory.checks": "500",
}
_TEXTS = 512


#: How vocabularies cut words that keep letters, digits and marks apart.
_APART = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Latin letters, each one character in every normal form that composes, and marks behind them.
_LATIN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-/:-@\[-`{-~]*)$"


def _piece_ids(vocabulary: str) -> WordResults[str, bytes] | None:
    """Ids of lower-case letters or of marks without white space, if the vocabulary encodes them by themselves.

    Such pieces need none of the steps before the merges, which take most of the time, and many fit in one text.
    """
    settings = json.loads(vocabulary)
    steps, cut = settings["normalizer"] or {}, settings["pre_tokenizer"] or {}
    kinds = [step["type"] for step in steps.get("normalizers", [])]
    patterns = [step.get("pattern") for step in cut.get("pretokenizers", [])]
    suffix = settings["model"].get("end_of_word_suffix")
    if kinds != ["NFC", "Replace", "Lowercase"] or patterns != [{"Regex": _APART}, None] or not suffix:
        return None
    from tokenizers import Tokenizer, pre_tokenizers

    settings["normalizer"] = None
    tokenizer = Tokenizer.from_str(json.dumps(settings))
    by_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), by_bytes])
    is_last = np.array([tokenizer.id_to_token(i).endswith(suffix) for i in range(tokenizer.get_vocab_size())])

    def encode(pieces: list[str]) -> Iterable[bytes]:
        texts = [" ".join(pieces[at : at + 64]) for at in range(0, len(pieces), 64)]
        for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            ids = np.array(encoded.ids, np.int32)
            stops, data = (np.flatnonzero(is_last[ids]) * 4 + 4).tolist(), ids.tobytes()
            yield from (data[a:b] for a, b in zip([0, *stops], stops))

    return WordResults(encode, most_size=1 << 23)


def _word_ids(vocabulary: str) -> WordResults[bytes, bytes]:
    """Ids of any words, as bytes."""
    # Spark runs one task for each core already.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)

    def encode(words: list[bytes]) -> Iterable[bytes]:
        texts = [w.decode("utf-8", "replace") for w in words]
        return (array("i", e.ids).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    return WordResults(encode, most_size=1 << 23)


def _lists(results: WordResults, words: pa.Array) -> pa.ListArray:
    """Ids of each of ``words``, none for null; equal words are looked up once."""
    coded = words.dictionary_encode()
    plain = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    known = results.of([plain])
    ids = [known[w] for w in plain]
    stops = np.cumsum([0, *map(len, ids)]) // 4
    values = pa.Array.from_buffers(pa.int32(), stops[-1], [None, pa.py_buffer(b"".join(ids))])
    return pa.ListArray.from_arrays(pa.array(stops, pa.int32()), values).take(coded.indices)


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> Callable[[pa.Array], pa.ListArray]:
    """A function from words to their ids. A Python worker keeps it, with the ids it knows, for its later tasks."""
    whole, pieces = _word_ids(vocabulary), _piece_ids(vocabulary)

    def encode(words: pa.Array) -> pa.ListArray:
        if pieces is None:
            return _lists(whole, words.cast(pa.binary()))
        cut = pc.extract_regex(words, _LATIN)
        letters, marks = pc.struct_field(cut, "letters"), pc.struct_field(cut, "marks")
        others = pc.if_else(cut.is_null(), words, None).cast(pa.binary())
        marks = pc.if_else(pc.equal(marks, ""), None, marks)
        parts = [_lists(pieces, pc.utf8_lower(letters)), _lists(pieces, marks), _lists(whole, others)]
        # The parts of a word lie side by side.
        places = np.arange(3 * len(words)).reshape(3, -1).ravel(order="F")
        ids = pa.concat_arrays(parts).take(pa.array(places))
        return pa.ListArray.from_arrays(pa.array(ids.offsets.to_numpy()[::3]), ids.values)

    return encode


def _text_ids(vocabulary: str, texts: pa.Array, end_id: int) -> pa.ListArray:
    """Ids of each text and ``end_id``.

    Arrow finds the different words and copies their ids to each place, so Python handles each word once.
    """
    words = pc.ascii_split_whitespace(texts.fill_null(""))
    coded = words.flatten().dictionary_encode()
    ids = _encoder(vocabulary)(coded.dictionary).take(coded.indices)
    stops = ids.offsets.to_numpy()[words.offsets.to_numpy()]
    values = np.insert(ids.values.to_numpy(), stops[1:], end_id)
    return pa.ListArray.from_arrays(pa.array(stops + np.arange(len(stops)), pa.int32()), pa.array(values, pa.int32()))


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str, end_id: int, stripe_bytes: int = 64 << 20) -> None:
    """Encode ``docs`` and write them to a new folder ``path``.

    ``tokenizer_file`` is a vocabulary of the tokenizers library that drops white
    space and so encodes each word by itself; a word is encoded once for many
    texts. ``end_id`` follows each document. A null or empty text has only that.
    Rows without ``doc_id`` come first, and rows that share one stand in the order
    of a hash of their texts. Each task writes one file as it encodes, so no text
    or id is held longer than its batch.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        for whole in batches:
            for batch in (whole.slice(at, _TEXTS) for at in range(0, whole.num_rows, _TEXTS)):
                ids = _text_ids(vocabulary, batch.column(1), end_id)
                stops = ids.offsets.to_numpy()[1:].astype(np.int64) + total
                total = int(stops[-1])
                columns = [batch.column(0), pa.array(np.full(len(ids), part, np.int32)), pa.array(stops), ids]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "stop", "ids"])

    order = [F.col("doc_id"), F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    writer = rows.mapInArrow(encode, TOKEN_SCHEMA).write.options(**_ORC_OPTIONS, **{"orc.stripe.size": str(stripe_bytes)})
    writer.orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents written to ``path``: ``doc_id, start, ids``.

    ``start`` is the number of ids of all documents before. A filter on ``doc_id``
    reaches the files, which are then read only where the id may be.
    """
    rows = spark.read.schema(TOKEN_SCHEMA).orc(path)
    # One row for each file.
    sizes = rows.groupBy("part").agg(F.max("stop").alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    start = F.col("before") + F.col("stop") - F.size("ids")
    return rows.join(F.broadcast(starts), "part").select("doc_id", start.alias("start"), "ids")


def ids_crc32(ids: str | Column) -> Column:
    """Checksum of an array of ids as unsigned 32-bit numbers, lowest byte first."""

    @F.arrow_udf("long")
    def checksum(column: pa.Array) -> pa.Array:
        offsets, values = column.offsets.to_numpy(), column.values.to_numpy().astype("<u4", copy=False)
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.int64())

    return checksum(ids)
