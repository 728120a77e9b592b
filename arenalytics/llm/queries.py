"""Ready-made jobs: each applies one operator to its table in a folder of ``<table>.parquet``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import fresh_folder
from .hash_forest import nearest_neighbours
from .language import identify_language
from .main_text import extract_main_text
from .mixing import mix_sources
from .near_duplicates import near_duplicate_classes
from .templates import find_leaks
from .text_tokens import decode_ids, encode_texts
from .token_files import read_tokens, write_tokens
from .toxicity import score_toxicity
from .url_filter import Rule, judge_urls


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return near_duplicate_classes(_table(spark, folder, "documents"))


def _fold(parts: int) -> Column:
    """A repeatable fold of each document: the checksum of its id as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth is held out from learning."""
    docs, held_out = _table(spark, folder, "documents"), _fold(5) == 0
    scored = score_toxicity(docs, _table(spark, folder, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter is held out from learning."""
    docs, held_out = _table(spark, folder, "documents"), _fold(4) == 2
    found = identify_language(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page."""
    return extract_main_text(_table(spark, folder, "pages"))


URL_RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
             Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]


def url_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the url of every page under the standing rules."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def benchmark_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents sampled to the target mix, with the odds they were sampled at."""
    mixed = mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc.doc_id", "doc.source", "doc.lang", "topic", "tokens", "odds")


def _tokenizer(path: str | None, name: str) -> str:
    return Path(path or Path(os.environ["TOKENIZER_DIR"], name)).read_text()


END_OF_TEXT = 2


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of every document, read the files back, and sum them up."""
    return write_and_read_tokens(_table(spark, folder, "documents"))


def write_and_read_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Place, length and checksum of each document's ids, from files written for this run.

    ``tokenizer`` is the path of a tokenizer file; it defaults to ``byte_bpe_50k.json`` in the
    folder that ``TOKENIZER_DIR`` names.
    """
    path = fresh_folder(docs.sparkSession, "token-files")
    vocabulary = _tokenizer(tokenizer, "byte_bpe_50k.json")
    write_tokens(docs, path, vocabulary, END_OF_TEXT)
    return read_tokens(docs.sparkSession, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def text_tokens_job(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document and decode it again: number of ids, and digests of the ids and the decoded text.

    ``tokenizer`` is the path of a tokenizer file; it defaults to ``word_bpe_49k.json`` in the
    folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = _tokenizer(tokenizer, "word_bpe_49k.json")
    decoded = decode_ids(encode_texts(_table(spark, folder, "documents"), vocabulary), vocabulary)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
