import os

from pyspark.sql import functions as F

from threadweave.llm.language import identify_languages, keep_identified
from threadweave.llm.quality import keep_good, score_quality
from threadweave.sources.tables import read_table

ODD = [(900, None, "en", None), (901, "", None, None), (902, "12 34 !", None, "s"), (903, "the and " * 200_000, None, "s")]


def test_languages_of_documents_kept_apart(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "sf0.01"), "documents")
    found = identify_languages(docs, F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    right = found.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97


def test_quality_agrees_with_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = read_table(spark, folder, "labels")
    rows = score_quality(read_table(spark, folder, "documents"), labels).join(labels, "doc_id").toPandas()
    assert (rows["kept"] == (rows["quality"] == 1)).mean() > 0.95
    assert rows["kept"][rows["quality"] == 1].mean() > 0.98


def test_odd_texts(documents, spark):
    table = documents([(1, "le la un", "fr", "s"), (2, "the of and", "en", "s"), *ODD, (904, "½ ² Ⅷ 7", None, "s")])
    found = {r["doc_id"]: r["lang_pred"] for r in identify_languages(table, F.lit(False)).collect()}
    assert found == {1: "fr", 2: "en", 900: "und", 901: "und", 902: "und", 903: "en", 904: "und"}
    assert sorted(r["doc_id"] for r in keep_identified(table).collect()) == [1, 2, 903]
    labels = spark.createDataFrame([(1, 1), (1, 1), (None, 0), (2, None)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in score_quality(table, labels).collect()}
    assert scores[900] == scores[901] == 0 and scores[1] == 0.5
    assert keep_good(table, labels).columns == table.columns
    for job in (lambda t: identify_languages(t, F.lit(False)), keep_identified, lambda t: score_quality(t, labels)):
        assert job(documents([])).count() == 0
