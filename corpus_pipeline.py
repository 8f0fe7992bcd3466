"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, root) and returns a DataFrame, which is written as
Parquet and read again as the next stage's ``docs``.  ``root`` is the folder of
tables.  All stages but the last return the columns of ``docs``.  Lists of ids grow
with the corpus, so they are joined by shuffle and never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.jobs import surrogate_key, word_vocabulary
from eventflow.llm.mixing import mixed_rows
from eventflow.llm.near_duplicates import near_duplicate_groups
from eventflow.llm.packing import packed_sequences
from eventflow.llm.quality import clean_lines
from eventflow.llm.surrogates import with_surrogates
from eventflow.llm.tables import stored


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` after a change of its texts, with n_chars counted again if it has that column."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs.select(columns)


def clean(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules keep, without the lines that fail them."""
    kept = clean_lines(docs).where("quality.kept")
    return _with_text(kept.withColumn("text", F.col("quality.clean_text")), docs.columns)


def deduplicate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    dropped = near_duplicate_groups(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with surrogates in the place of personal data."""
    return _with_text(with_surrogates(docs, surrogate_key()), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixed_rows(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' token ids in sequences of one length."""
    return packed_sequences(docs, word_vocabulary())


STAGES = [
    ("quality rules", clean),
    ("near duplicates", deduplicate),
    ("personal data", replace_personal_data),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
