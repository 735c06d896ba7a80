"""Prepare a document corpus for training: keep clear languages, drop repeats, mix sources and encode.

Each stage takes (spark, docs, location) and returns a frame that is written
and read back before the next. All but the last keep the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm import bpe_lexicon, language_id, line_chunks, near_copies, source_mix
from ledgerloom.session import write_and_read


# Slots of the mix that stay together in one file.
STRETCH_SLOTS = 4096


def keep_clear_languages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents whose text has letters and one likely language."""
    found = language_id.identify_languages(docs, host="source")
    return found.filter("accepted").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with nothing else go."""
    cut = line_chunks.remove_repeated_chunks(docs)
    kept = cut.filter((F.col("removed_chunks") == 0) | (F.trim("text") != ""))
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    groups = near_copies.group_near_copies(docs)
    named = groups.filter("node is not null")
    first = named.groupBy("class_id").agg(F.min(F.struct("doc_id", "node")).alias("first")).select("first.doc_id", "first.node")
    marked = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64("text").alias("node"))
    # Rows repeated as a whole share their id and text; one of them stays.
    repeats = Window.partitionBy("node", "doc_id").orderBy(F.lit(0))
    chosen = marked.join(first.withColumnRenamed("doc_id", "first_id").hint("merge"), "node").filter(F.col("doc_id").eqNullSafe(F.col("first_id")))
    chosen = chosen.withColumn("copy", F.row_number().over(repeats)).filter("copy = 1").select("row.*")
    blank = ~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return chosen.unionByName(docs.filter(blank))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Each document as often as the mix takes it: words taken by its size, rounded, 0 to 3 times.

    Every file holds whole stretches of the mix in order, so any part of it has the sources near their target shares.
    """
    places, mix = source_mix.mix_sources(docs)
    taken = source_mix.taken_words(places, mix).filter("size > 0")
    times = taken.groupBy("doc_id", "source", "size").agg(
        (F.sum("taken") / F.sum("size")).alias("share"), F.array_sort(F.flatten(F.collect_list("slots"))).alias("_slots")
    )
    times = times.select(*(F.col(c).alias(f"_{c}") for c in ("doc_id", "source", "size")), F.round("share").cast("int").alias("_times"), "_slots")
    sized = docs.withColumn("_own_size", F.size(source_mix.words(F.coalesce("text", F.lit("")))).cast("bigint"))
    same = (
        F.col("doc_id").eqNullSafe(F.col("_doc_id")) & F.col("source").eqNullSafe(F.col("_source")) & (F.col("_own_size") == F.col("_size"))
    )
    repeated = sized.join(times.filter("_times > 0").hint("merge"), same).withColumn("_slot", F.explode(F.slice("_slots", F.lit(1), F.col("_times"))))
    stretch = F.floor(F.col("_slot") / STRETCH_SLOTS)
    return repeated.repartition(stretch).sortWithinPartitions("_slot").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers in a binary."""
    coded = bpe_lexicon.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return coded.select("doc_id", "lang", "source", F.expr("octet_length(ids) div 4").cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("language ID", keep_clear_languages),
    ("line dedup", drop_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("mixing sources", mix_to_target_weights),
    ("BPE encoding", encode_tokens),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the documents below `location`."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = write_and_read(stage(spark, docs, location), "corpus_pipeline")
    return STAGES[-1][1](spark, docs, location)
