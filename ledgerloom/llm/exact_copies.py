"""Find exact copies of texts through an extendible-hash index on shared files.

The index holds one entry for each 64-bit text key. Buckets are ranges of
keys, named by the keys' first bits. A bucket with too many entries is split by
one more bit, which doubles the directory, until all fit. Each bucket's owner
task then compares the bytes of the texts that share a key and gives those
that differ numbers of their own.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import write_and_read

BUCKET_KEYS = 4096


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and all else as it is; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)  # there, the much faster lower() does the same
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _bucket(depth: Column | int) -> Column:
    """The first `depth` bits of `key`, behind a 1 that tells buckets of different depth apart."""
    depth = F.lit(depth) if isinstance(depth, int) else depth
    top = F.expr("shiftrightunsigned(key, 32)")  # 32 bits name more buckets than any table needs
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), depth.cast("int")) + F.floor(
        top / F.pow(F.lit(2.0), 32 - depth)
    ).cast("bigint")


def place_in_buckets(keys: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Add `bucket` to rows with unique `key`, so that no bucket has more than `bucket_keys` of them."""
    depth = max(0, (keys.count() // bucket_keys).bit_length() - 1)
    placed = keys.withColumn("depth", F.lit(depth)).withColumn("bucket", _bucket(depth))
    while depth < 32:
        overfull = placed.groupBy("bucket").count().filter(F.col("count") > bucket_keys).select("bucket", F.lit(1).alias("split"))
        overfull = write_and_read(overfull, "copy_index_splits")
        if overfull.isEmpty():
            break
        depth += 1
        placed = (
            placed.join(overfull, "bucket", "left")
            .withColumn("depth", F.col("depth") + F.coalesce("split", F.lit(0)))
            .withColumn("bucket", _bucket(F.col("depth")))
            .drop("split")
        )
    return placed.drop("depth")


def find_copies(df: DataFrame, text: str = "text", key: str = "doc_id", bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """One row for each row of `df`: (doc_id, keep_id, group_size, kept, text_sha256).

    Texts are copies when they are equal after lower-casing A-Z. The copy with
    the largest id stays; of rows that share this id, one. Null ids come last.
    A null text counts as empty.
    """
    body = lower_ascii(F.col(text))
    rows = write_and_read(
        df.select(
            F.col(key).alias("doc_id"), F.monotonically_increasing_id().alias("row_no"), body.alias("body")
        ).select("doc_id", "row_no", F.xxhash64("body").alias("key"), F.sha2("body", 256).alias("text_sha256")),
        "copy_rows",
    )
    entries = write_and_read(rows.groupBy("key").agg(F.count("*").alias("rows")), "copy_keys")
    index = write_and_read(
        place_in_buckets(entries, bucket_keys).repartition("bucket").sortWithinPartitions("bucket", "key"), "copy_index"
    )
    # Only keys of several rows need their texts. Equal texts meet before the shuffle, so a large group is no burden.
    shared = index.filter("rows > 1").select("key", "bucket")
    texts = df.select(body.alias("body")).withColumn("key", F.xxhash64("body")).join(shared, "key")
    same_key = Window.partitionBy("bucket", "key").orderBy("body")
    chains = (
        texts.groupBy("bucket", "key", "body").agg(F.count("*").alias("copies"))
        .withColumn("chain", F.row_number().over(same_key))
        .select("key", "chain", F.sha2("body", 256).alias("text_sha256"))
    )
    placed = rows.join(chains, ["key", "text_sha256"], "left").fillna(1, ["chain"])
    placed = write_and_read(placed, "copy_chains")
    newest = F.max(F.struct("doc_id", "row_no")).alias("newest")
    groups = placed.groupBy("key", "chain").agg(newest, F.count("*").alias("group_size")).filter("group_size > 1")
    return placed.join(groups, ["key", "chain"], "left").select(
        "doc_id",
        F.when(F.col("newest").isNull(), F.col("doc_id")).otherwise(F.col("newest.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.coalesce(F.col("newest.row_no") == F.col("row_no"), F.lit(True)).alias("kept"),
        "text_sha256",
    )
