"""Generate the five related source tables at a chosen size, entirely with column expressions.

Every value is a function of the row's key and a seed (md5-derived), so generation is parallel,
repeatable and independent of partitioning. Foreign keys always point at existing parents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Invented name parts for generated people and products.
FIRST_NAMES = ["Ada", "Bram", "Cleo", "Dario", "Esme", "Farid", "Greta", "Hugo", "Ines", "Jonas",
               "Kaia", "Lior", "Mira", "Nils", "Oona", "Pavel", "Quinn", "Rosa", "Soren", "Tilde"]
LAST_NAMES = ["Arden", "Birch", "Calder", "Dunmore", "Ellery", "Fairweather", "Galloway", "Hartwell",
              "Ivers", "Juniper", "Kestrel", "Lowry", "Marlowe", "Northcott", "Oakes", "Penrose"]
WORDS = ["amber", "brisk", "cobalt", "delta", "ember", "fable", "granite", "harbor", "indigo", "jasper",
         "kinetic", "lumen", "meadow", "nimbus", "orbit", "prism", "quartz", "ridge", "summit", "tundra"]
# Value sets of the shop schema: product categories, order, payment method and payment statuses.
CATEGORIES = ["Electronics", "Books", "Clothing", "Home", "Sports", "Food", "Toys", "Beauty", "Auto", "Garden"]
ORDER_STATUSES = ["PENDING", "PROCESSING", "SHIPPED", "DELIVERED", "CANCELLED"]
PAYMENT_METHODS = ["CREDIT_CARD", "DEBIT_CARD", "PAYPAL", "BANK_TRANSFER", "CASH"]
PAYMENT_STATUSES = ["PENDING", "COMPLETED", "FAILED", "REFUNDED"]
EPOCH_START = 1735689600  # 2025-01-01T00:00:00Z, the oldest generated row time, in seconds
SPAN_SECONDS = 365 * 86400


def _u(seed: int, salt: str) -> Column:
    """A uniform non-negative long derived from (seed, salt, id)."""
    return F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:{salt}:"), F.col("id").cast("string"))), 1, 15), 16, 10).cast("bigint")


def _pick(values: list[str], seed: int, salt: str) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(_u(seed, salt), F.lit(len(values))) + 1).cast("int"))


def _between(lo: int, hi: int, seed: int, salt: str) -> Column:
    return F.pmod(_u(seed, salt), F.lit(hi - lo + 1)) + F.lit(lo)


def _cents(lo_cents: int, hi_cents: int, seed: int, salt: str, dtype: str) -> Column:
    return (_between(lo_cents, hi_cents, seed, salt).cast("decimal(20,0)") / F.lit(100)).cast(dtype)


def _times(seed: int) -> tuple[Column, Column]:
    created = F.timestamp_seconds(F.lit(EPOCH_START) + F.pmod(_u(seed, "created"), F.lit(SPAN_SECONDS)))
    updated = created + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.pmod(_u(seed, "updated"), F.lit(86400 * 30)).cast("decimal(18,6)"))
    return created, updated


def generate_tables(spark: SparkSession, counts: dict[str, int], seed: int = 42,
                    partitions: int | None = None) -> dict[str, DataFrame]:
    """customers, products, orders, order_items and payments with ``counts`` rows each."""
    def ids(n: int) -> DataFrame:
        return spark.range(1, n + 1, numPartitions=partitions).withColumnRenamed("id", "id")

    nc, np_, no = counts["customers"], counts["products"], counts["orders"]
    c_created, c_updated = _times(seed)
    customers = ids(nc).select(
        "id",
        F.concat_ws(" ", _pick(FIRST_NAMES, seed, "first"), _pick(LAST_NAMES, seed, "last")).alias("name"),
        F.concat(F.lit("user"), (F.col("id") - 1).cast("string"), F.lit("_"),
                 F.substring(F.md5(F.concat(F.lit(f"{seed}:mail:"), F.col("id").cast("string"))), 1, 8),
                 F.lit("@example.com")).alias("email"),
        F.format_string("%03d-%03d-%04d", _between(200, 999, seed, "p1"), _between(0, 999, seed, "p2"),
                        _between(0, 9999, seed, "p3")).alias("phone"),
        c_created.alias("created_at"), c_updated.alias("updated_at"))
    products = ids(np_).select(
        "id",
        F.concat_ws(" ", F.initcap(_pick(WORDS, seed, "w1")), F.initcap(_pick(WORDS, seed, "w2"))).alias("name"),
        _pick(CATEGORIES, seed, "cat").alias("category"),
        _cents(100, 99999, seed, "price", "decimal(10,2)").alias("price"),
        _between(0, 1000, seed, "stock").cast("int").alias("stock"),
        c_created.alias("created_at"), c_updated.alias("updated_at"))
    orders = ids(no).select(
        "id", (_between(1, max(nc, 1), seed, "cust")).alias("customer_id"),
        _pick(ORDER_STATUSES, seed, "status").alias("status"),
        _cents(1000, 500000, seed, "total", "decimal(12,2)").alias("total_amount"),
        c_created.alias("created_at"), c_updated.alias("updated_at"))
    items = ids(counts["order_items"]).select(
        "id", _between(1, max(no, 1), seed, "order").alias("order_id"),
        _between(1, max(np_, 1), seed, "product").alias("product_id"),
        _between(1, 10, seed, "qty").cast("int").alias("quantity"),
        _cents(100, 99999, seed, "unit", "decimal(10,2)").alias("unit_price"),
        c_created.alias("created_at"))
    # One payment per order, then second payments from the first order on.
    payments = ids(counts["payments"]).select(
        "id", (F.pmod(F.col("id") - 1, F.lit(max(no, 1))) + 1).alias("order_id"),
        _pick(PAYMENT_METHODS, seed, "method").alias("payment_method"),
        _cents(1000, 500000, seed, "amount", "decimal(12,2)").alias("amount"),
        _pick(PAYMENT_STATUSES, seed, "pstatus").alias("status"),
        F.regexp_replace(F.md5(F.concat(F.lit(f"{seed}:ref:"), F.col("id").cast("string"))),
                         r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5").alias("transaction_ref"),
        c_created.alias("created_at"), c_updated.alias("updated_at"))
    return {"customers": customers, "products": products, "orders": orders, "order_items": items,
            "payments": payments}
