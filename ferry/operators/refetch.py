"""Keys to read again from the source because a change to them could not be used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.operators.changes import POSITION
from ferry.operators.fold import KEYS


def record_key(key: str = "key", field: str = "id") -> Column:
    """The integer ``field`` of a record's own JSON key, which is readable even if its value is not; else null."""
    value = F.try_variant_get(F.try_parse_json(F.make_valid_utf8(F.col(key).cast("string"))), f"$.{field}", "variant")
    whole = F.schema_of_variant(value).isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    return F.when(whole, F.try_variant_get(value, "$", "bigint"))


def refetch_keys(rejected: DataFrame, state: DataFrame) -> DataFrame:
    """Per key, the unusable changes that nothing later in the log has made good.

    ``rejected`` has unusable records with their position, ``table_name`` and ``id`` (null if unreadable);
    ``state`` is the fold of all usable changes. A record is made good by a later delete of its key or by
    the change that its row now stands on, if that is later. Records without an id never are.
    """
    settled = state.select(*KEYS, F.greatest("last_delete", "winner.pos").alias("_settled"), F.col("winner").isNotNull().alias("_present"))
    return (rejected.dropDuplicates(POSITION).join(settled, KEYS, "left")
            .filter(F.col("_settled").isNull() | (F.col("_settled") <= F.col("offset")))
            .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"),
                                F.coalesce(F.max("_present"), F.lit(False)).alias("present")))
