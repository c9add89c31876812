"""Apply the change stream to the replica with ``foreachBatch``, surviving restarts.

Each micro-batch is decoded, its unusable records are written to the quarantine, and its usable
changes are folded into the replica state. The state keeps every key's winner and last delete
position, so folding is associative and idempotent: any split into batches, a redelivered batch,
or a restart between batches gives the same final rows.

Nothing is replaced in place. Each batch folds only its own changes and writes them to replica tables
in a folder of its own, which a repeated batch overwrites whole; a batch counts once its commit row is
written. The replica is the fold of the start and all committed batches. From time to time they are
merged into a new start, which readers use only once it is complete. What the running stream wrote
before and no longer needs is then removed, so the target stays in proportion to the replica.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators.changes import POSITION, classify_records
from ferry.operators.fold import change_events, fold, state_events
from ferry.session import remove_made
from ferry.spec import image_columns

COMMITS_SCHEMA = "batch_id bigint"
#: Batches after which the state is merged into a new start.
MERGE_EVERY = 100


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_change_stream(spark: SparkSession, folder: str, name: str = "change_records.parquet",
                       files_per_trigger: int | None = None) -> DataFrame:
    """The change records of ``folder``/``name`` as a stream, with the declared transport schema.

    ``name`` may be one Parquet file or a folder of them; new files in the folder arrive as new
    micro-batches (``files_per_trigger`` bounds a batch).
    """
    from ferry.sources import CHANGE_RECORDS_SCHEMA

    reader = spark.readStream.schema(CHANGE_RECORDS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = f"{folder.rstrip('/')}/{name}"
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", name).parquet(folder)


def committed(spark: SparkSession, target: str, kind: str) -> list[int]:
    """Numbers of the committed batches (kind ``batch``) or starts (kind ``start``), ascending."""
    if not _is_dir(spark, f"{target}/commits/{kind}"):
        return []
    rows = spark.read.schema(COMMITS_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{target}/commits/{kind}")
    return sorted(r["batch_id"] for r in rows.distinct().collect())


_COLUMNS = [c for c in image_columns() if c.name != "id"]
#: Columns of the replica tables: what the fold needs to know of each row, and the row itself.
REPLICA_SCHEMA = "id bigint, _last_delete bigint, _pin int, _version timestamp, _pos bigint, " + ", ".join(
    f"{c.name} {c.dtype}" for c in _COLUMNS) + ", table_name string"


def write_tables(state: DataFrame, path: str) -> None:
    """Write a fold's state as typed tables, one folder per source table; deleted rows keep their delete position."""
    (state.select("id", F.col("last_delete").alias("_last_delete"), *[F.col(f"winner.{c}").alias(f"_{c}") for c in ("pin", "version", "pos")],
                  *[F.col(f"winner.payload.{c.name}").alias(c.name) for c in _COLUMNS], "table_name")
     .write.mode("overwrite").partitionBy("table_name").parquet(path))


def folder_of(target: str, kind: str, number: int) -> str:
    return f"{target}/replica/kind={kind}/number={number}"


def read_tables(spark: SparkSession, target: str, parts: list[tuple[str, int]]) -> DataFrame:
    payload = F.struct(*[F.col(c.name) for c in image_columns()])
    winner = F.struct(F.col("_pin").alias("pin"), F.col("_version").alias("version"), F.col("_pos").alias("pos"), payload.alias("payload"))
    tables = spark.read.schema(REPLICA_SCHEMA).option("basePath", f"{target}/replica").parquet(*[folder_of(target, *part) for part in parts])
    return tables.select(
        "table_name", "id", F.col("_last_delete").alias("last_delete"), F.when(F.col("_pos").isNotNull(), winner).alias("winner"))


def read_state(spark: SparkSession, target: str, keys: DataFrame | None = None) -> DataFrame:
    """The replica state: key, winner and last delete, from the last start and the batches after it.

    With ``keys`` (table_name and id, each once) only their rows are folded.
    """
    start = committed(spark, target, "start")[-1]
    later = [b for b in committed(spark, target, "batch") if b > start]
    parts = read_tables(spark, target, [("start", start), *[("batch", b) for b in later]])
    if keys is not None:
        parts = parts.join(keys, ["table_name", "id"], "left_semi")
    return fold(state_events(parts)) if later else parts


def initialise(spark: SparkSession, target: str, start_events: DataFrame) -> None:
    """Seed the state from the starting replica (e.g. extract events) unless a state exists."""
    if not committed(spark, target, "start"):
        write_tables(fold(start_events), folder_of(target, "start", -1))
        commit(spark, target, "start", -1)


def merge_state(spark: SparkSession, target: str, made: list[tuple[str, int]] | None = None) -> None:
    """Write the present state as a new start; until that is committed, readers use the old one.

    ``made`` has the starts and batches that the running stream wrote; those the new start replaces are removed.
    """
    batches = committed(spark, target, "batch")
    if not batches or batches[-1] <= committed(spark, target, "start")[-1]:
        return
    newest = batches[-1]
    write_tables(read_state(spark, target), folder_of(target, "start", newest))
    commit(spark, target, "start", newest)
    if made is not None:
        old = [(kind, n) for kind, n in made if n < newest or (kind, n) == ("batch", newest)]
        remove_made(spark, [f"{target}/commits/{kind}/{n}" for kind, n in old] + [folder_of(target, *part) for part in old])
        made[:] = [("start", newest), *[x for x in made if x not in old]]


def commit(spark: SparkSession, target: str, kind: str, number: int) -> None:
    spark.createDataFrame([(number,)], COMMITS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{target}/commits/{kind}/{number}")


def apply_batch(spark: SparkSession, target: str, batch: DataFrame, batch_id: int, made: list[tuple[str, int]] | None = None,
                merge_every: int = MERGE_EVERY) -> None:
    """Quarantine, fold and write one micro-batch; the commit row is written last."""
    classified = classify_records(batch).persist()
    try:
        # Copies of a bad record are removed when the quarantine is read, not per batch.
        bad = classified.filter(F.col("reason").isNotNull()).select(
            "topic", "partition", "offset", "reason", F.col("text").alias("value"))
        bad.write.mode("overwrite").parquet(f"{target}/quarantine/batch={batch_id}")
        changes = classified.filter(F.col("reason").isNull()).drop("reason", "text")
        write_tables(fold(change_events(changes)), folder_of(target, "batch", batch_id))
        commit(spark, target, "batch", batch_id)
        if made is not None:
            made.append(("batch", batch_id))
    finally:
        classified.unpersist()
    if batch_id % merge_every == merge_every - 1:
        merge_state(spark, target, made)


def start_replication(spark: SparkSession, records: DataFrame, target: str, checkpoint: str,
                      available_now: bool = True, merge_every: int = MERGE_EVERY):
    """Start the replication stream over ``records`` (a streaming DataFrame); returns the query."""
    made: list[tuple[str, int]] = []
    writer = (records.writeStream.foreachBatch(lambda df, bid: apply_batch(spark, target, df, bid, made, merge_every))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def quarantine_table(spark: SparkSession, target: str) -> DataFrame:
    """The quarantine across batches, once per position (a redelivered bad record counts once)."""
    return spark.read.parquet(f"{target}/quarantine").drop("batch").dropDuplicates(POSITION)
