"""Corpus jobs: each reads tables below a folder, runs one operator over all rows and returns one row for each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (
    bpe_lexicon,
    collocations,
    exact_copies,
    fingerprints,
    language_id,
    lexical_search,
    line_chunks,
    near_copies,
    personal_data,
    quality_ranking,
    source_mix,
    token_files,
    url_rules,
)


def documents(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(f"{location}/documents.parquet")


def personal_data_spans(spark: SparkSession, location: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the exact spans, and all spans.

    A span reads kind:start:end in code points, the end exclusive. `spans`
    also has those of kind `secret`, which a trained model finds.
    """
    found = personal_data.find_personal_data(documents(spark, location).select("doc_id", "text"))
    exact = F.filter("personal", lambda s: s["kind"] != "secret")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    counts = [count(kind) for kind in personal_data.KINDS]
    return found.select(
        "doc_id", *counts[:-1], F.sha2(listed(exact), 256).alias("base_sha256"), listed("personal").alias("spans"), counts[-1]
    )


def mix_document_sources(spark: SparkSession, location: str) -> DataFrame:
    """Words that the mix takes of each document and its first slot there, with its source's size and target."""
    places, mix = source_mix.mix_sources(documents(spark, location))
    return source_mix.taken_words(places, mix).select(
        "doc_id", "size", "source_size", "target", "taken", F.get("slots", F.lit(0)).alias("first_slot")
    )


def remove_repeated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Documents without the passages that an earlier document has too."""
    return line_chunks.remove_repeated_chunks(documents(spark, location)).select("doc_id", "text", "removed_chunks")


def find_exact_copies(spark: SparkSession, location: str) -> DataFrame:
    """For each document, the copy of it that stays and how many copies there are."""
    return exact_copies.find_copies(documents(spark, location))


def fingerprint_documents(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, with their likeness.

    In the edited copy, the start of the next document replaces the last half.
    """
    docs = documents(spark, location).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = fingerprints.add_fingerprint(docs)
    paired = fingerprints.with_next(docs, "doc_id", ["text", "sketch"], "next")
    paired = paired.withColumn("edited", fingerprints.edited(F.col("text"), F.col("next.text")))
    both = fingerprints.add_fingerprint(paired, "edited", "edited_sketch").select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        "sketch", "edited_sketch", F.col("next.sketch").alias("next_sketch"),
    )
    return both.select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprints.as_text(F.col("sketch")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        fingerprints.resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        fingerprints.resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        fingerprints.distinct_shingles(F.col("sketch")).alias("distinct_shingles"),
    )


def encode_documents(spark: SparkSession, location: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of all documents, and digests of their ids and of the text decoded from them.

    `vocabulary` is a tokenizers JSON file; by default word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = bpe_lexicon.encode_documents(documents(spark, location).select("doc_id", "text"), path)
    return coded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def link_near_copies(spark: SparkSession, location: str) -> DataFrame:
    """The class of near copies that each document is in, and the number of its links."""
    found = near_copies.group_near_copies(documents(spark, location))
    return found.select("doc_id", "class_id", "n_links", "copies")


URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def judge_page_urls(spark: SparkSession, location: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    pages = spark.read.parquet(f"{location}/pages.parquet").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def identify_document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The most likely language of each document, and whether it is clear enough to keep the document."""
    found = language_id.identify_languages(documents(spark, location), host="source")
    return found.select("doc_id", "language", "confidence", F.col("accepted").alias("kept"))


def score_document_quality(spark: SparkSession, location: str) -> DataFrame:
    """A quality score for each document. A quarter of the ids is held out: their labels are never read."""
    held_out = lambda c: F.coalesce(F.crc32(F.col(c).cast("string")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{location}/labels.parquet").filter(~held_out("doc_id"))
    scored = quality_ranking.rank_documents(documents(spark, location), labels.select("doc_id", F.col("quality").alias("label")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def store_token_files(spark: SparkSession, location: str, vocabulary: str | None = None) -> DataFrame:
    """Write the token ids of all documents to compressed files, then read them back: each document's place, length and checksum.

    `vocabulary` is a tokenizers JSON file; by default byte_bpe_50k.json in the
    folder that TOKENIZER_DIR names. Id 0 ends each document.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.write_token_files(documents(spark, location), path, end_id=0)
    stored = token_files.read_documents(token_files.list_documents(files))
    return stored.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def rank_documents_for_benchmark(spark: SparkSession, location: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, weighed by how rare the shared words are."""
    items = spark.read.parquet(f"{location}/benchmark.parquet")
    return lexical_search.rank_documents(documents(spark, location), items)


def mine_phrases(spark: SparkSession, location: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most beyond chance."""
    return collocations.mine_collocations(documents(spark, location))
