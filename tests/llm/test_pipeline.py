"""The corpus pipeline on a small made-up corpus."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_what_is_new_and_clean(spark, tmp_path):
    pick = random.Random(4)
    words = lambda n: " ".join("".join(pick.choice("aeioustrnl") for _ in range(pick.randint(2, 7))) for _ in range(n))
    clean, passage, item = words(300), words(80), words(20)
    texts = [clean, clean, f"{words(200)} {passage}", f"{passage} {words(200)}", f"{words(40)} {item}", None, "123", words(100)]
    docs = spark.createDataFrame([(i, t, "en", "made up", 7, i, "x", i, i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long, "
                                 # Named like columns that the stages make.
                                 "cut int, hits string, row int, print int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    rows = {r.doc_id: r for r in kept.collect()}
    assert sorted(rows) == [0, 2, 3, 7]
    assert all((r.cut, r.hits, r.row, r.print) == (i, "x", i, i) for i, r in rows.items())
    assert rows[0].text == clean and rows[2].text == texts[2] and len(rows[3].text.split()) == 200
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in packed.select("doc_id").distinct().collect()) == [0, 2, 3, 7]
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0
