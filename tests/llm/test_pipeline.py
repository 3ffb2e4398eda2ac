"""The whole way from documents to shards, on rows made up for the test."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, _row int, _k1 string, words int"


def _write(spark, folder, documents, labels, benchmark):
    spark.createDataFrame(documents, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_documents_to_shards(spark, scratch):
    draw = random.Random(2)
    words = {lang: [f"{lang}{number}" for number in range(200)] for lang in ("en", "de", "fr", "es")}
    item = " ".join(f"secret{number}" for number in range(12))
    rows, labels = [], []
    for number in range(400):
        lang = draw.choices(list(words), [5, 2, 2, 1])[0]
        text = " ".join(draw.choices(words[lang], k=60))
        text = f"{text} grumbleface" if number % 8 == 0 else f"{text} {item}" if number % 8 == 1 else text  # an insult made up for the test
        rows.append((number, text, lang, f"s{number % 3}", len(text), 1, "k", 9))
        labels.append((number, 1, int(number % 8 == 0)))
    copies = [(1_000 + number, rows[2][1], *rows[2][2:]) for number in range(30)]
    odd = [(2_000, None, None, None, None, None, None, None), (2_001, "", "en", "s1", 0, 1, "k", 9), (2_001, "", "en", "s1", 0, 1, "k", 9)]
    _write(spark, scratch, rows + copies + odd, labels, [(1, item)])
    dealt = corpus_pipeline.run(spark, scratch)
    assert dealt.columns == [*(column.split()[0] for column in COLUMNS.split(", ")), "shard", "slot"]
    kept = {row.doc_id for row in dealt.select("doc_id").distinct().collect()}
    assert kept == {number for number in range(400) if number % 8 > 1} | {2_000, 2_001}
    sizes = [row["count"] for row in dealt.groupBy("shard").count().collect()]
    assert max(sizes) - min(sizes) <= 1


def test_no_documents(spark, scratch):
    _write(spark, scratch, [], [], [])
    assert corpus_pipeline.run(spark, scratch).collect() == []
