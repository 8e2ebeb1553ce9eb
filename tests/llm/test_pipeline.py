import random

import pytest

import corpus_pipeline


@pytest.fixture
def tables(spark, tmp_path):
    """Made-up documents: originals, near copies, benchmark passages, personal data and rows without text."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    texts = [" ".join(word() for _ in range(120)) for _ in range(40)]
    question = " ".join(word() for _ in range(15))
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[0], "en", "web", 1), (101, texts[1], "en", "web", 1), (0, texts[0], "en", "web", 1)]
    rows += [(102, f"{texts[2][:300]} {question}", "en", "web", 1), (103, "made-up address: x.y@example.org " + texts[3][:400], None, None, 1)]
    rows += [(104, None, "en", "web", 0), (105, "", "en", "web", 0), (106, "12 !", "en", "web", 4), (None, " ".join(texts[5].split()[::-1]), "en", None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, kept = docs.columns, []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tables).write.parquet(f"{tables}/{number}")
        docs = spark.read.parquet(f"{tables}/{number}")
        assert docs.columns == columns
        kept.append(sorted((r.doc_id if r.doc_id is not None else -1) for r in docs.collect()))
    clean = [-1, *range(40), 103]
    assert kept[0] == sorted([*clean, 0, 100, 101, 102])
    assert kept[1] == sorted([*clean, 102])
    assert kept[2] == kept[3] == clean
    assert set(kept[4]) <= set(clean)
    masked = spark.read.parquet(f"{tables}/3").where("doc_id = 103").first()
    assert masked.text.startswith("made-up address: <email> ") and masked.n_chars == len(masked.text)


def test_empty_table(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_rows_with_missing_or_repeated_ids_are_judged_by_their_own_texts(spark, tmp_path):
    rng = random.Random(9)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(120)) for _ in range(6)]
    question = " ".join(texts[5].split()[20:40])
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3]), (None, texts[3]), (None, texts[5]), (7, texts[5] + " x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one_each = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    found = sorted(((r.doc_id or 0, r.text) for r in one_each.collect()), key=str)
    assert found == sorted([(0, texts[0]), (0, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[5] + " x")], key=str)
    clean = corpus_pipeline.drop_benchmark_documents(spark, docs, str(tmp_path))
    assert sorted(((r.doc_id or 0, r.text) for r in clean.collect()), key=str) == sorted(((i or 0, t) for i, t in rows[:7]), key=str)
