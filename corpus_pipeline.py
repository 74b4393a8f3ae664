"""A corpus pipeline: from raw documents to token ids.

Each stage takes (spark, docs, folder), works on all rows that the stage before it
kept, and returns documents; the last one returns their token ids. Stages hand
over written Parquet tables, so a failed run can go on from the last one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import bpe, decontaminate, language, line_dedup, simhash
from aerolake.session import staged

#: A document is dropped if its language is not so many times as likely as by chance.
LEAST_OVER_CHANCE = 1.2


#: Rows that a Python step gets at once. Documents can be long, and their texts are held several times over.
ROWS_AT_ONCE = 1000


def _few_at_once(stage):
    """The stage, with a session setting that keeps batches of documents small."""
    def limited(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)
        return stage(spark, docs, folder)
    return limited


def known_language(spark: SparkSession, docs: DataFrame, folder: str, least_over_chance: float = LEAST_OVER_CHANCE) -> DataFrame:
    """Drop documents without a letter and those in no language that the network knows.

    Where no document has a language to learn from, all with a letter stay.
    """
    model = language.learn_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, model)
    known = (F.col("language.lang_pred") != language.UNDETERMINED) & (F.col("language.score") >= least_over_chance / max(len(model.languages), 2))
    return found.where(known).select("row.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that an earlier document holds too; n_chars follows the text."""
    kept = line_dedup.drop_repeated_lines(docs).select("row.*")
    return kept.withColumn("n_chars", F.length("text").cast("long"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs, words=3, max_bits=2)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every document, and decode the ids again as a check that can be read."""
    tokenizer = bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return bpe.decode(bpe.encode(docs, tokenizer), tokenizer)


STAGES = [
    ("language", _few_at_once(known_language)),
    ("lines", _few_at_once(without_repeated_lines)),
    ("near duplicates", _few_at_once(without_near_duplicates)),
    ("benchmark", _few_at_once(without_benchmark_passages)),
    ("tokens", _few_at_once(token_ids)),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of a folder: doc_id, ids, decoded."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
