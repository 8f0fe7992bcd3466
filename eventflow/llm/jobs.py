"""The corpus operators over a folder of tables, with production parameters.

Each job takes the session and the folder.  The path of the tokenizer files
comes from the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.attribution import section_tokens
from eventflow.llm.mixing import mixed_documents
from eventflow.llm.near_duplicates import near_duplicate_groups
from eventflow.llm.packing import packed_sequences
from eventflow.llm.phrases import collocations
from eventflow.llm.quality import clean_lines
from eventflow.llm.secret_scan import KINDS, secrets
from eventflow.llm.surrogates import with_surrogates
from eventflow.llm.token_store import read_token_store, write_token_store
from eventflow.llm.tokens import ID
from eventflow.llm.toxicity import toxicity_scores
from eventflow.session import workspace


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def word_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


#: Ids of the word vocabulary lie below this.
WORD_IDS = 49_408


def surrogate_key() -> bytes:
    """The key of surrogates from the environment variable SURROGATE_KEY; set a secret one in production."""
    return os.environ.get("SURROGATE_KEY", "surrogates").encode()


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 85 percent or more."""
    return near_duplicate_groups(_documents(spark, root), percent=85)


def packed(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the sequences of 2048 tokens."""
    pieces = packed_sequences(_documents(spark, root), word_vocabulary())
    return pieces.select("doc_id", "start", (F.length("ids") / ID.itemsize).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def mixed(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix of all sources by weight takes from each document."""
    return mixed_documents(_documents(spark, root)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document's text."""
    return clean_lines(_documents(spark, root).select("doc_id", "text")).select(
        "doc_id", *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")])


def token_store(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids as compressed blocks, and read every document back."""
    path = workspace(spark, "token-store")
    write_token_store(_documents(spark, root), path, word_vocabulary(), WORD_IDS)
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document's text, as it stands and in encoded parts."""
    found = secrets(_documents(spark, root))
    plain = F.filter("secrets", lambda s: s["layer"] == 0)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def line_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole text."""
    return section_tokens(_documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def personal_data_replaced(spark: SparkSession, root: str) -> DataFrame:
    """All documents with surrogates in the place of personal data."""
    return with_surrogates(_documents(spark, root), surrogate_key())


def phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words stick together best."""
    return collocations(_documents(spark, root))


#: Rows with this remainder of crc32(doc_id) by 4 are never learnt from.
HELD_OUT = 2
TOXIC_FROM = 0.3


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == HELD_OUT
    docs = _documents(spark, root).select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out).select("doc_id", "toxic")
    return toxicity_scores(docs, labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
