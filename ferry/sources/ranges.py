"""Keyed source tables read by key range, from DataFrames or out of a relational database.

Keys are sparse, so a source first says which ranges hold keys; the copy then asks for some of them
at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.spec import TABLES


def range_of(key: Column, width: int) -> Column:
    """The start of the aligned range of ``width`` keys that holds ``key``."""
    return (key - F.pmod(key, F.lit(width))).cast("bigint")


def occupied_ranges(df: DataFrame, width: int, key: str = "id") -> DataFrame:
    """Ranges that hold keys, with their rows."""
    return (df.groupBy(range_of(F.col(key), width).alias("range_lo")).agg(F.count(F.lit(1)).alias("rows"))
            .select("range_lo", (F.col("range_lo") + width).alias("range_hi"), "rows"))


def range_scan(df: DataFrame, ranges: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``df`` with range_lo <= key < range_hi for some row of ``ranges``.

    Ranges of any width are matched exactly: each range is listed under every aligned block of
    the largest width it overlaps, the join is an equi-join on the block, and the bounds are a
    residual filter. The outer bounds reach the scan, which skips files and row groups by them.
    Rows are returned sorted by key within each partition.
    """
    bounds = ranges.agg(F.max(F.col("range_hi") - F.col("range_lo")).alias("width"), F.min("range_lo").alias("lo"),
                        F.max("range_hi").alias("hi")).first()
    width = bounds["width"] or 1
    r = ranges.select("range_lo", "range_hi").distinct().filter("range_hi > range_lo").withColumn(
        "_blk", F.explode(F.sequence(range_of(F.col("range_lo"), width), range_of(F.col("range_hi") - 1, width),
                                     F.lit(width).cast("bigint"))))
    near = df.filter((F.col(key) >= F.lit(bounds["lo"])) & (F.col(key) < F.lit(bounds["hi"])))
    hits = near.withColumn("_blk", range_of(F.col(key), width)).join(r, "_blk").filter(
        (F.col(key) >= F.col("range_lo")) & (F.col(key) < F.col("range_hi")))
    return hits.drop("_blk", "range_lo", "range_hi").sortWithinPartitions(key)


class Extracts:
    """Source tables given as DataFrames."""

    def __init__(self, tables: dict[str, DataFrame]):
        self.tables = tables

    def ranges(self, table: str, width: int) -> DataFrame:
        return occupied_ranges(self.tables[table], width)

    def rows(self, table: str, ranges: DataFrame) -> DataFrame:
        return range_scan(self.tables[table], ranges)


class Database:
    """Source tables in a relational database, read over JDBC in parallel.

    The database finds the ranges that hold keys and filters by its key index. ``properties`` are
    those of Spark's JDBC source (user, password, driver); ``schema`` is put before table names.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None, schema: str = "",
                 tables: list[str] | None = None):
        self.spark, self.url, self.properties = spark, url, properties or {}
        self.prefix = f"{schema}." if schema else ""
        self.tables = tables or list(TABLES)

    def ranges(self, table: str, width: int) -> DataFrame:
        query = f"({ranges_query(self.prefix + table, TABLES[table].key, width)}) occupied"
        found = self.spark.read.jdbc(self.url, query, properties=self.properties).toDF("range_lo", "rows")
        lo = F.col("range_lo").cast("bigint")
        return found.select(lo.alias("range_lo"), (lo + width).alias("range_hi"), F.col("rows").cast("bigint").alias("rows"))

    def rows(self, table: str, ranges: DataFrame) -> DataFrame:
        """The rows of a bounded number of ranges: one query and partition per stretch of ranges."""
        spec = TABLES[table]
        wanted = sorted((r["range_lo"], r["range_hi"]) for r in ranges.select("range_lo", "range_hi").collect())
        found = self.spark.read.jdbc(self.url, self.prefix + table, predicates=range_predicates(wanted, spec.key),
                                     properties=self.properties)
        return found.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns])


def ranges_query(table: str, key: str, width: int) -> str:
    """SQL for the starts of the aligned ranges that hold keys, and their rows; negative keys included."""
    start = f"{key} - MOD(MOD({key}, {width}) + {width}, {width})"
    return f"SELECT {start} AS range_lo, COUNT(*) AS row_count FROM {table} GROUP BY {start}"


def range_predicates(ranges: list[tuple[int, int]], key: str = "id", most: int = 16) -> list[str]:
    """WHERE clauses for sorted half-open ranges; up to ``most`` neighbours without a gap share one."""
    stretches: list[list[int]] = []
    for lo, hi in ranges:
        if stretches and stretches[-1][1] == lo and stretches[-1][2] < most:
            stretches[-1][1:] = [hi, stretches[-1][2] + 1]
        else:
            stretches.append([lo, hi, 1])
    return [f"{key} >= {int(lo)} AND {key} < {int(hi)}" for lo, hi, _ in stretches]
