"""Jobs over named tables in a folder; each returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import (
    bpe,
    filter_audit,
    languages,
    licences,
    mixing,
    neighbours,
    page_text,
    phrases,
    repeats,
    simhash,
    toxicity,
    url_filter,
)
from lodestar.sources.tables import read_table

# Hosts and path starts whose pages are taken or left out.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
VOCABULARY = "byte_bpe_50k.json"


def vocabulary_path() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return bpe.encode_text(docs, vocabulary_path(), decoded="text").select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, longest fitting rule and verdict of every page's url."""
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's words and target."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "source")
    return mixing.plan_mix(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return simhash.near_duplicates(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def held_out(id: Column) -> Column:
    """Whether a document's label is kept from training: one in four, by a checksum of its id."""
    return F.coalesce(F.crc32(id.cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels that are not held out."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    labels = read_table(spark, tables, "labels").select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    return toxicity.score_texts(docs, labels).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "evidence"
    )


def repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    pages = page_text.main_text(read_table(spark, tables, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def licence_statements(spark: SparkSession, tables: str) -> DataFrame:
    """Every licence statement in the documents, with its family."""
    return licences.scan_licences(read_table(spark, tables, "documents").select("doc_id", "text"))


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    vectors = read_table(spark, tables, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors, "vec_id % 100 = 0").select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def filter_overlaps(spark: SparkSession, tables: str) -> DataFrame:
    """What five text filters remove from each language, in every order in which they could run."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    labels = read_table(spark, tables, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failures = filter_audit.text_failures(docs).join(labels, "doc_id", "left")
    return filter_audit.audit(failures, "ABCDE", part="lang")


def kept_from_learning(id: Column) -> Column:
    """Whether a document is kept from learning languages: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(id.cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learnt from the documents that are not held out."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    names, table = languages.learn_languages(docs.where(~kept_from_learning(F.col("doc_id"))))
    found = languages.identify_languages(docs, names, table)
    return found.select("doc_id", kept_from_learning(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "languages")


def language_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 most telling phrases of two or three words in each language."""
    return phrases.collocations(read_table(spark, tables, "documents").select("lang", "text"))
