import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_effect(spark, tmp_path):
    draw = random.Random(8)
    text = lambda n: " ".join(draw.choice("abcdefghijklmnopqrstuvwxyz") + draw.choice("aeiou") + draw.choice("lmnrst") for _ in range(n))
    texts = {i: text(40) for i in range(100)}
    texts |= {i: texts[i] + " grubworm" for i in range(0, 100, 5)}  # an insult made up for the test
    item = text(20)
    texts[1] = texts[2] + " "
    texts[4] = texts[3] + " more"
    texts[6] = f"{texts[6]} {item} {text(30)}"
    rows = [(i, t, "en", None, None, "7") for i, t in texts.items()] + [
        (7, texts[7], "en", None, None, "7"), (200, None, None, None, None, "7"), (None, text(9), None, None, None, "7")]
    spark.createDataFrame(rows, SCHEMA + ", score string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    gone = set(range(0, 100, 5)) | {2, 4, 6}
    assert sorted(r.doc_id for r in found if r.doc_id is not None) == sorted(set(range(100)) - gone | {200})
    assert len(found) == 100 - len(gone) + 2
    assert {r.score for r in found} == {"7"}  # a column of the documents, not the model's score


def test_empty_tables(spark, tmp_path):
    for name, schema in (("documents", SCHEMA), ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
