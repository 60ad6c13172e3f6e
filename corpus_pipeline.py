"""A training corpus from raw documents: filter, deduplicate, mix and tokenize.

Each stage takes (spark, docs, tables) and returns the documents that go on to the next one; ``run`` writes
every stage's result to shared storage and reads it back, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import bpe, mixing, repeats, simhash, toxicity
from lodestar.llm.queries import vocabulary_path
from lodestar.llm.storage import written
from lodestar.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents whose text scores as toxic; rows that share an id are judged together."""
    scores = toxicity.score_texts(docs, read_table(spark, tables, "labels").select("doc_id", "toxic"))
    rejected = written(scores.where("predicted = 1").select("doc_id").distinct(), "toxic-documents")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group with SimHash fingerprints four bits apart or fewer."""
    return simhash.keep_one(docs, shingle=4, max_bits=4)


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut out strings of 50 bytes that an earlier document holds; characters cut in half are replaced."""
    text = F.make_valid_utf8(F.col("text").cast("string"))
    left = repeats.remove_repeats(docs).withColumn("text", text)
    return left.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or thin out documents towards the target weights of their sources."""
    return mixing.mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    tokens = bpe.encode_text(docs, vocabulary_path(), decoded="text")
    return tokens.withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_dedup", drop_near_duplicates),
    ("suffix_dedup", drop_repeated_strings),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over table ``documents`` in folder ``tables``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name)
    return docs
