"""Each stage of the corpus pipeline on small made-up documents."""

import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(pipeline.STAGES)


def documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, "made up", len(text or "")) for i, text, lang in rows], COLUMNS)


def words(seed, n=60):
    choose = random.Random(seed)
    return " ".join("".join(choose.choices("abcdefghij", k=choose.randint(3, 8))) for _ in range(n))


def ids(df):
    return sorted(r["doc_id"] for r in df.collect())


@pytest.mark.parametrize("languages", [[None, None], ["en", "en"], ["en", "ru"]])
def test_only_documents_without_letters_go(spark, languages):
    rows = [(i, words(i), languages[0]) for i in range(20)] + [(100 + i, "".join(map(chr, random.Random(i).choices(range(0x430, 0x450), k=40))), languages[1]) for i in range(20)]
    odd = [(200, None, None), (201, "", "en"), (202, "12 + 3 = 15", "en")]
    docs = documents(spark, rows + odd)
    kept = STAGES["language identification"](spark, docs, "")
    assert kept.columns == docs.columns and ids(kept) == [r[0] for r in rows]


def test_one_of_each_group_of_near_duplicates_stays(spark):
    rows = [(i, words(i), "en") for i in range(6)]
    rows += [(10, words(3), None), (11, words(3) + " end", "en"), (12, words(4).upper(), "en"), (13, None, None), (14, None, None)]
    assert ids(STAGES["near-duplicate removal"](spark, documents(spark, rows), "")) == [0, 1, 2, 3, 4, 5, 13, 14]


def test_documents_that_quote_the_benchmark_go(spark, tmp_path):
    spark.createDataFrame([("q1", words(500, 20)), ("q2", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, words(1), "en"), (2, f"{words(2)} {words(500, 20)}", "en"), (3, f"{words(3, 900)} {words(500, 20)}", "en"), (4, None, None)]
    assert ids(STAGES["benchmark decontamination"](spark, documents(spark, rows), str(tmp_path))) == [1, 3, 4]


def test_all_stages_together(spark, tmp_path):
    rows = [(i, words(i), "en") for i in range(5)] + [(5, words(0), "en"), (6, "?!", "en"), (7, words(500, 20), "en")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", words(500, 20))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in result) == [0, 1, 2, 3, 4]
    assert all(r["n_tokens"] == len(r["token_ids"]) / 4 > 60 for r in result)
