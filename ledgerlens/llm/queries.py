"""Corpus jobs: each reads the tables below a folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bestfit, exact, language, lines, mixing, packing, passages, pii, quality, search, secrets, simhash
from .common import span_text

#: Folder of the public tokenizer files; every executor must be able to read it.
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> list[list[quality.Condition]]:
    """Rules learned from the labelled documents among ``docs``."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.learn_rules(quality.labelled_statistics(docs, labels))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every document in a mix of sources weighted by the square root of their size: doc_id, source, slot, start."""
    rows = documents(spark, sf_dir).select(F.col("doc_id").alias("id"), "source", F.length("text").alias("size"))
    return mixing.placed(rows, *mixing.tempered_parts(rows)).select(F.col("id").alias("doc_id"), "source", "slot", "start")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: four-word shingles, at most four differing bits."""
    return simhash.near_duplicates(documents(spark, sf_dir)).drop("copy")


def _counted(rows: DataFrame, kinds: list[str], added: str) -> DataFrame:
    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return rows.select("doc_id", *map(count, kinds), F.sha2(span_text(F.col("known"), kinds), 256).alias("base_sha256"),
                       span_text(F.concat("known", added), [*kinds, "random"]).alias("spans"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, a digest and all spans of personal data in every document."""
    return _counted(pii.find_personal_data(documents(spark, sf_dir)), pii.KINDS, "inferred")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document and whether the base conditions and the learned rules keep it."""
    docs = documents(spark, sf_dir)
    return quality.judged(docs, quality_rules(spark, docs, sf_dir))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its token ids."""
    pieces = packing.cut_documents(documents(spark, sf_dir), f"{TOKENIZERS}/word_bpe_49k.json")
    return packing.assign_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; documents whose id hash is a multiple of five are held out from learning."""
    docs = documents(spark, sf_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    languages, model = language.fit(docs.where(~held_out), language.vocabulary(f"{TOKENIZERS}/piece_bpe_32k.model"))
    return language.identify(docs, languages, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def exact_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of equal texts of every document, with the row that stays."""
    return exact.exact_copies(documents(spark, sf_dir))


def line_deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the line passages that an earlier document has."""
    return lines.without_repeated_lines(documents(spark, sf_dir))


def passage_deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the sentence passages that an earlier document has."""
    return passages.without_repeated_passages(documents(spark, sf_dir))


def secrets_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, a digest and all spans of secrets in every document."""
    return _counted(secrets.find_secrets(documents(spark, sf_dir)), list(secrets.KNOWN), "random")


def lexical_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item: item_id, rank, doc_id, score."""
    return search.search(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


LEXICAL_SEARCH_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), counts AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS n FROM words GROUP BY doc_id, term
), totals AS (
    SELECT count(DISTINCT doc_id) AS docs, count(*) AS length FROM words
), weights AS (
    SELECT term, CAST(floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1))) AS BIGINT) AS weight FROM counts, totals GROUP BY term
), asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                       '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), scores AS (
    SELECT item_id, doc_id, CAST(sum(weight * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // length)))) AS BIGINT) AS score
    FROM asked JOIN weights USING (term) JOIN counts USING (term), totals
    GROUP BY item_id, doc_id
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
"""


def best_fit_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in as few sequences of 4,096 tokens as best fit needs, with a checksum of its token ids."""
    pieces = packing.cut_documents(documents(spark, sf_dir), f"{TOKENIZERS}/word_bpe_49k.json", length=bestfit.LENGTH)
    placed = bestfit.assign_best_fit(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids", "doc_tokens"))
    return placed.select("doc_id", (F.col("start") / bestfit.LENGTH).cast("int").alias("piece"), "start", "length", "ids_crc32", "sequence_id", "offset")
