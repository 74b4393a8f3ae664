import corpus_pipeline
from pyspark.sql import functions as F


def test_documents_without_a_language_stay(spark, documents):
    docs = documents([(1, "some text"), (2, None), (3, ""), (4, "12 %"), (None, "été"), (6, "漢字")]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.text for r in kept.collect()} == {"some text", "été", "漢字"}
