"""From raw documents to training sequences, in five stages.

Every stage gets the documents that the one before it kept, as a table written to
shared storage, and works on all of them. All but the last return the columns of
``documents``; the last returns where each piece of each document stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.components import saved
from leadlens.llm.language import UNDETERMINED, language, learn_profiles
from leadlens.llm.packing import pack
from leadlens.llm.pii import redacted
from leadlens.llm.quality_model import GOOD, fit_quality, quality
from leadlens.llm.remembered import read_spec, tokenizer_file
from leadlens.llm.simhash import near_duplicates

#: Memory for words of each worker that packs; the workers hold what earlier stages left there, too.
PACKING_BYTES = 20_000_000


def unused(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; a missing ``lang`` is filled in.

    Profiles are learnt from the documents' own labels. Null, empty and
    letterless texts go. Without any label no language can be told and all stay.
    """
    profiles = learn_profiles(docs)
    if not profiles:
        return docs
    found = unused(docs, "found")
    told = docs.withColumn(found, language("text", profiles)["lang"]).where(F.col(found) != UNDETERMINED)
    return told.withColumn("lang", F.coalesce("lang", found)).select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality machine scores as good; null and empty texts get a score like any other."""
    machine = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality("text", machine) >= GOOD)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Rows that share an id, or have none, are told apart by a number of their own. A
    row without an id stays only where its group has no other.
    """
    row = unused(docs, "row")
    rows = saved(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))
    classes = near_duplicates(rows.select(place.alias("doc_id"), "text"), shingle_words=4, max_bits=4)
    first = classes.where(F.col("doc_id.row") == F.col("component_id.row")).select(F.col("doc_id.row").alias(row))
    return rows.join(first, row, "left_semi").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their personal data replaced by its kind; ``n_chars`` follows the new text."""
    clean = docs.withColumn("text", redacted("text"))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 4096 tokens; a null or empty text is one end token."""
    return pack(docs, read_spec(tokenizer_file("word_bpe_49k.json")), remembered=PACKING_BYTES)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("personal data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
