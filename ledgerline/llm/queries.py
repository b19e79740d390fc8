"""Corpus jobs with their production settings, each over its whole input table.

Every function takes a session and the folder of the input tables, and returns one DataFrame.
Token ids and texts stay out of the results: digests stand for them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (block_dedup, decontamination, language_id, line_templates, near_duplicates, neighbour_graph,
                            packing, phrases, quality, secret_ledger, suffix_repeats, token_alignment, token_counts)
from ledgerline.llm.storage import written
from ledgerline.session import checkpoint_root

SEQUENCE_TOKENS = 2048


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def _tokenizer(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold benchmark items, with the words of each item found in place."""
    return decontamination.benchmark_overlaps(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Stretches of documents that repeat 40 words or more found elsewhere."""
    return suffix_repeats.repeated_passages(_table(spark, base, "documents"))


def _fold(doc_id: Column, folds: int) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def _held_out(doc_id: Column) -> Column:
    """One fold of three is kept for measuring the classifier."""
    return _fold(doc_id, 3) == 1


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Probability that each document is good, learnt from two of three folds."""
    docs = _table(spark, base, "documents")
    model = quality.fit_quality(docs, _table(spark, base, "labels"), lambda i: ~_held_out(i))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one, by inner product."""
    return neighbour_graph.nearest_neighbours(_table(spark, base, "embeddings"), lambda i: i % 20 == 0)


def document_classes(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(_table(spark, base, "documents"))


def documents_without_templates(spark: SparkSession, base: str) -> DataFrame:
    """Every document without its boilerplate lines: digest and length of what is left."""
    docs = _table(spark, base, "documents").select("doc_id", "text", F.octet_length("text").alias("n_bytes"))
    return line_templates.drop_recurring_lines(docs).select(
        "doc_id", "n_bytes", F.octet_length("text").alias("n_bytes_kept"), F.sha2("text", 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document: counts by kind and all spans.  Starts a ledger of its own."""
    ledger = f"{checkpoint_root(spark)}/secret-ledger-{uuid.uuid4().hex[:12]}"
    found = secret_ledger.scan_versions(_table(spark, base, "documents"), ledger)
    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")

    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def document_repeats_removed(spark: SparkSession, base: str) -> DataFrame:
    """Documents without passages of 20 words or more that stand earlier in the corpus."""
    kept = block_dedup.remove_repeated_passages(_table(spark, base, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(_table(spark, base, "documents"), _tokenizer(), SEQUENCE_TOKENS)
    digests = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return packing.place_pieces(digests, SEQUENCE_TOKENS)


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document, and whether it is too long for one training sequence."""
    counts = token_counts.count_tokens(_table(spark, base, "documents"), _tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learnt from four of five folds."""
    docs = _table(spark, base, "documents")
    model = language_id.fit_languages(docs, lambda i: _fold(i, 5) != 0)
    found = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(F.col("doc_id"), 5) == 0).alias("held_out"), "lang_pred", "score")


def language_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    found = phrases.top_phrases(phrases.collocations(_table(spark, base, "documents")), 2000)
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_token_alignment(spark: SparkSession, base: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, and how usual the links between their tokens are."""
    aligned = token_alignment.align_tokens(_table(spark, base, "documents"), _tokenizer("byte_bpe_50k.json"),
                                           _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    stored = written(aligned.withColumn("groups_sha256", digest).drop("groups"), "token-alignment")
    return token_alignment.weigh_links(stored).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
