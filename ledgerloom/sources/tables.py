"""Reading the ledger tables and removing redelivered copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.schemas import TABLES

ROWS_PER_TASK = 1_000_000


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one table from `location` with its declared schema (nothing inferred)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(location, name))


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str] | None = None,
    partition_column: str = "id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Read one table from a live database over JDBC, cast to its declared schema.

    With `num_partitions`, the read is split into that many range queries on
    `partition_column` between its current minimum and maximum, so a large
    table is not pulled through one connection. The database's JDBC driver
    must be on the cluster's class path.
    """
    props = dict(properties or {})
    reader = spark.read.options(**props)
    if num_partitions:
        bounds = (  # a reader of its own, since a reader keeps its options
            spark.read.options(**props).format("jdbc")
            .option("url", url)
            .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {name}")
            .load()
            .first()
        )
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds["lo"] if bounds["lo"] is not None else 0))
            .option("upperBound", str(bounds["hi"] if bounds["hi"] is not None else 0))
            .option("numPartitions", str(num_partitions))
        )
    raw = reader.format("jdbc").option("url", url).option("dbtable", name).load()
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLES[name].fields])


class Tables:
    """Lazy accessor for the tables stored under one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.location, name)
        raise AttributeError(name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.location, name)


def once(df: DataFrame, *cols: str) -> DataFrame:
    """Keep one row of each group of identical rows, after pruning to `cols`.

    Redelivered rows are byte-identical copies, so a distinct over the
    projected columns (which include the row's id) keeps each row once.
    Pruning first keeps the shuffle narrow, and the partial aggregate drops
    most copies before they are shuffled.
    """
    return (df.select(*cols) if cols else df).distinct()


def spread(df: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """`df` shuffled by `keys` into one part for each ROWS_PER_TASK rows of `table`, so that tasks don't grow with it.

    Small tables leave `df` as it is: the session's own number of shuffle partitions will do.
    `table` should be a stored one, whose rows are counted from its files' footers.
    """
    parts = -(-table.count() // ROWS_PER_TASK)
    return df.repartition(parts, *keys) if parts > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


def once_by(df: DataFrame, key: str, *cols: str, table: DataFrame | None = None) -> DataFrame:
    """Like `once` over `key` and `cols`, shuffled by `key` alone.

    A join or grouping on `key` that follows finds the rows in place, so they are shuffled once.
    To be joined to a larger table, name that `table`: both then have equally many parts.
    """
    return spread(df.select(key, *cols).repartition(key), df if table is None else table, key).distinct()


def first_copies(requests: DataFrame) -> DataFrame:
    """One row per request_id: its earliest received_at copy.

    Ties on received_at are broken by the smallest remaining values, by taking
    the minimum of a struct that leads with received_at.
    """
    rest = [c for c in requests.columns if c not in ("request_id", "received_at")]
    packed = F.min(F.struct("received_at", *rest)).alias("r")
    return requests.groupBy("request_id").agg(packed).select(
        "request_id", "r.received_at", *[F.col(f"r.{c}").alias(c) for c in rest]
    ).select(*requests.columns)


def route_requests(requests: DataFrame, route: str) -> DataFrame:
    """First copies of the requests sent to one route."""
    return first_copies(requests.filter(F.col("route") == F.lit(route)))


def latest_instant(df: DataFrame, col: str) -> Column:
    """The latest value of `col`, as a scalar subquery usable in any expression."""
    return df.agg(F.max(col)).scalar()
