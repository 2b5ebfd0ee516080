"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists (name, function); each function takes (spark, docs, folder) and
returns what the next stage gets.  ``run`` applies them to a folder's documents
and keeps every stage's result as Parquet in the shared folder.

Null and empty texts have no words, so the quality rules drop them; documents without
an id are treated like any other; further columns pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseflow.llm import decontamination, line_dedup, packing, quality_rules, simhash
from creaseflow.session import run_dir
from creaseflow.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that fail a quality rule."""
    return quality_rules.keep_good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one copy of every line that repeats across documents, exactly or nearly."""
    columns = docs.columns
    # The operator adds a last column, whose name a document column may have too.
    cleaned = line_dedup.remove_repeated_lines(docs).toDF(*columns, "_".join(["removed", *columns])).select(*columns)
    if "n_chars" in columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return simhash.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that contain benchmark passages."""
    return decontamination.keep_clean_documents(docs, spark.read.parquet(table_path(folder, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet`` and return the packed pieces."""
    docs, out = spark.read.parquet(table_path(folder, "documents")), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{out}/stage-{i}.parquet"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
