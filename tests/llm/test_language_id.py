import os

from pyspark.sql import functions as F
from tests.conftest import data_root

from swapkit.llm.language_id import UNDETERMINED, document_languages, keep_identified, learn_dictionaries, predict_languages


def test_held_out_accuracy(spark):
    folder = os.path.join(data_root(), "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").where("lang IS NOT NULL AND n_chars >= 100").select("doc_id", "lang")
    found = document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    right, rows = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 100 and right / rows >= 0.95


def test_odd_texts_and_columns(spark):
    texts = ["the cat and the dog are in the house " * 4, "der Hund und die Katze sind in dem Haus " * 4]
    known = spark.createDataFrame([(texts[0], "en"), (texts[1], "de"), (None, "en"), ("", "de"), ("x", None)], "text string, lang string")
    learned = learn_dictionaries(known)
    rows = list(enumerate([texts[0] * 500, texts[1], None, "", "12 ½ _ …", "\U0001f600"]))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang int")
    found = {r.doc_id: r for r in predict_languages(docs, learned).collect()}
    assert [found[i].lang_pred for i in range(6)] == ["en", "de"] + [UNDETERMINED] * 4
    assert all(0 <= r.score <= 1 and r.rejected == (r.doc_id > 1) for r in found.values())
    kept = keep_identified(docs, learned)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "words")], "doc_id long, text string")
    assert predict_languages(docs, {}).first().lang_pred == UNDETERMINED
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert learn_dictionaries(empty) == {} and predict_languages(empty, {}).isEmpty()
