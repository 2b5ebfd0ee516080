"""The text operators applied to the tables of a data folder.

Every function takes ``(spark, folder)``, reads the whole of its tables
(``<folder>/<name>.parquet``) and returns one row per document or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseflow.llm import (
    collocations,
    decontamination,
    html_text,
    language,
    line_dedup,
    packing,
    quality_rules,
    simhash,
    token_counts,
    token_files,
    toxicity,
    vector_search,
)
from creaseflow.session import run_dir
from creaseflow.sources.tables import table_path


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _held_out(folds: int, fold: int) -> Column:
    """True for documents kept from learning: one fold by the checksum of the id; a null id is in none."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold, F.lit(False))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.score_documents(_read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1,024 tokens."""
    return packing.pack_documents(_read(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_read(spark, folder, "documents"))


def token_output(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files in the shared folder and check them by reading them back."""
    index = token_files.write_token_files(_read(spark, folder, "documents"), run_dir(spark, "tokens"))
    return token_files.checksums(index)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract(_read(spark, folder, "pages"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words and benchmark items found in every document, with the items' ids as one checksum."""
    found = decontamination.find_contamination(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs.where(~_held_out(5, 0)), _read(spark, folder, "labels").where(~_held_out(5, 0)))
    return toxicity.predict(docs, model).select(
        "doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those with a known language that are not held out."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.where(~_held_out(4, 2) & F.col("doc_id").isNotNull()))
    return language.predict(docs, model).select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document before and after personal data and keys are replaced."""
    return token_counts.count_tokens(_read(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that stand elsewhere too, and how many were removed."""
    return line_dedup.remove_repeated_lines(_read(spark, folder, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 rows nearest to every twentieth vector, by inner product."""
    return vector_search.nearest(_read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.mine(_read(spark, folder, "documents"))
