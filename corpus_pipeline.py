"""From raw documents to packed training sequences, one stage after the other.

Each stage takes what the one before kept. Its result is written as Parquet under the
session's checkpoint folder and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.decontamination import find_leaks
from tidewater.llm.encoders import tokenizer_file
from tidewater.llm.languages import UNKNOWN, identify_languages, learn_languages
from tidewater.llm.near_duplicates import near_duplicate_classes
from tidewater.llm.packing import pack_documents
from tidewater.llm.personal_data import find_personal_data, learn_secrets, redact
from tidewater.session import run_folder
from tidewater.tables import read_table

LEAST_SCORE = 0.5


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result and read it back; from the size of its files Spark decides whether to broadcast it."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in no recognisable language; the model learns from the rows that name theirs."""
    model = learn_languages(docs, tokenizer_file("piece_bpe_32k.model"))
    found = identify_languages(docs, model)
    return found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every near-duplicate class; rows without an id all stay."""
    first = near_duplicate_classes(docs).filter("doc_id = class_id").select("doc_id").distinct()
    kept = docs.filter("doc_id is not null").join(stored(first, "first-of-class"), "doc_id", "left_semi")
    return kept.dropDuplicates(["doc_id"]).unionByName(docs.filter("doc_id is null")).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(stored(leaks, "leaks"), "doc_id", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind."""
    hidden = redact(find_personal_data(docs, learn_secrets(docs)))
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack into sequences of 1,024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_languages),
    ("near_duplicates", keep_one_of_each),
    ("benchmark", drop_leaks),
    ("personal_data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace('_', '-')}")
    return docs
