"""The corpus jobs over a data folder: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import id_files, languages, packing, substring_dedup, token_counts
from tidewater.llm.decontamination import find_leaks
from tidewater.llm.encoders import tokenizer_file
from tidewater.llm.jaccard_join import jaccard_components
from tidewater.llm.near_duplicates import near_duplicate_classes
from tidewater.llm.personal_data import personal_data_report
from tidewater.llm.quality_rules import judge_quality
from tidewater.tables import read_table


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it is too long for a context of 4,096."""
    return token_counts.token_report(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into training sequences of 1,024 tokens."""
    return packing.packed_pieces(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def corpus_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document written as token ids to Arrow files and read back."""
    return id_files.id_file_round_trip(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 20 words or more that stand earlier in the corpus, removed from every document."""
    return substring_dedup.passage_dedup_report(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document: shingles of five words, similarity 0.8 or more."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them."""
    return languages.document_languages(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document, certified per language."""
    return judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and secrets in every document."""
    return personal_data_report(read_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of documents that share four fifths of their shingles of five words."""
    return jaccard_components(read_table(spark, folder, "documents"))
