"""What a change log still tells: every version a row had, and the records a replay cannot do without."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.operators.changes import POSITION
from ferry.operators.fold import DEFAULT_BUCKET_WIDTH, IMAGE_COLS, KEYS, change_events, fold
from ferry.spec import AS_OF

#: Outcomes that begin a version, besides the starting row; 'updated' and 'deleted' also end one.
BEGINS = ("start", "inserted", "updated")


def row_versions(accepted: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH, as_of=AS_OF) -> DataFrame:
    """One row per version of every row, from the events that changed something.

    ``accepted`` has a key, ``_pos``, ``_ver``, ``outcome`` (start, inserted, updated, deleted),
    ``commit_ts`` and the typed ``image``; it is read twice, so it should be a written table. Every
    event finds its neighbours within its bucket of positions, and at the bucket's ends among the
    first and last events of the key's other buckets, so a much-changed row stays spread out.
    """
    in_bucket = [*KEYS, "_bucket"]
    e = accepted.withColumn("_bucket", F.floor(F.col("_pos") / F.lit(bucket_width)).cast("bigint"))
    ending = F.struct("_pos", "outcome", "_ver", "commit_ts")
    near, far = Window.partitionBy(*in_bucket).orderBy("_pos"), Window.partitionBy(*KEYS).orderBy("_bucket")
    edges = (e.groupBy(*in_bucket).agg(F.min_by(ending, "_pos").alias("_first"), F.max_by("image", "_pos").alias("_last"))
             .withColumn("_after", F.lead("_first").over(far)).withColumn("_earlier", F.lag("_last").over(far)))
    e = (e.withColumn("_next", F.lead(ending).over(near)).withColumn("_prior", F.lag(F.struct("image")).over(near))
         .join(edges.select(*in_bucket, "_after", "_earlier"), in_bucket))
    after = F.coalesce("_next", "_after")
    before = F.when(F.col("_prior").isNotNull(), F.col("_prior.image")).otherwise(F.col("_earlier"))
    differing = F.array_compact(F.array(*[F.when(~F.col("image")[c.name].eqNullSafe(F.col("_before")[c.name]), F.lit(c.name))
                                          for c in sorted(IMAGE_COLS, key=lambda c: c.name) if c.name != "id"]))
    return (e.filter(F.col("outcome").isin(*BEGINS)).withColumn("_before", before).select(
        *KEYS, F.when(F.col("_pos") >= 0, F.col("_pos")).alias("from_offset"), after["_pos"].alias("to_offset"),
        F.col("_ver").alias("valid_from"),
        F.when(after["outcome"] == "deleted", F.coalesce(after["commit_ts"], F.lit(as_of))).otherwise(after["_ver"]).alias("valid_to"),
        F.when(F.col("outcome") == "updated", differing).alias("changed"), "image"))


def needed_positions(changes: DataFrame) -> DataFrame:
    """The log positions of usable changes that any replay still needs: two per row at most.

    They are the last delete, which also removes older starting rows, and the upsert that wins after
    it. ``changes`` is read twice, so it should be a written table.
    """
    state = fold(change_events(changes, F.lit(None).cast("string")))
    kept = state.select(*KEYS, F.explode(F.array_compact(F.array("last_delete", "winner.pos"))).alias("offset"))
    return changes.join(kept, [*KEYS, "offset"], "left_semi").select(*POSITION).distinct()


def compact_changes(records: DataFrame, changes: DataFrame) -> DataFrame:
    """The raw records that a replay still needs, each once and unchanged."""
    return records.join(needed_positions(changes), POSITION, "left_semi").dropDuplicates(POSITION)
