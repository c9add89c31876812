"""Field-level merge of changes into documents ($set semantics).

A change is accepted when its version is at least the stored version (the largest accepted version
since the key's last delete); a stale change is rejected whole, so it cannot even fill a field the
document lacks. Each accepted change sets exactly the fields its image supplies — null included —
converted to document form (money as numbers, instants as ISO text, ``id`` as ``_id``) and stamps
``_source_ts``. Fields no change supplies keep the document's value; new fields appear. A delete
removes the document and every earlier field.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.functions import iso_text, parse_money, parse_time_value
from ferry.operators.changes import classify_records
from ferry.operators.documents import distinct_docs, doc_version, with_variant
from ferry.operators.fold import events
from ferry.operators.outcomes import change_outcomes
from ferry.session import reuse
from ferry.spec import image_columns

KEYS = ["table_name", "id"]
# An unversioned document is never replaced by an upsert: it stands for the latest possible version.
UNVERSIONED = datetime(9999, 12, 31, tzinfo=timezone.utc)


def _json_string(c: Column) -> Column:
    """Text as a quoted, escaped JSON string; null stays null."""
    js = F.to_json(F.array(c))
    return F.when(c.isNotNull(), F.substring(js, F.lit(2), F.length(js) - 2))


def _document_value(name: Column, value: Column) -> Column:
    """A log image's field value (VARIANT) as document JSON, converted by the column's type."""
    raw = F.to_json(value)
    as_text = F.when(value.isNotNull(), F.coalesce(F.expr("try_variant_get(value, '$', 'string')"), raw))
    out = raw
    for c in image_columns():
        if c.kind == "money":
            conv = F.coalesce(parse_money(as_text, "decimal(38,10)").cast("double").cast("string"), raw)
        elif c.kind == "time":
            conv = F.coalesce(_json_string(iso_text(parse_time_value(as_text))), raw)
        else:
            continue
        out = F.when(name == c.name, conv).otherwise(out)
    return F.when(F.expr("is_variant_null(value)"), F.lit("null")).otherwise(out)


def merge_documents(docs: DataFrame, records: DataFrame) -> DataFrame:
    """The documents after the change log is merged field by field: (table_name, id, body).

    Only documents with changes in the log are taken apart; all others pass through as they are.
    """
    ch = reuse(classify_records(records).filter(F.col("reason").isNull())
               .select(*KEYS, "topic", "partition", "offset", "op", "version", "text"))
    touched = ch.select(*KEYS).distinct().withColumn("_touched", F.lit(True))
    stored = reuse(distinct_docs(docs).withColumnsRenamed({"collection": "table_name", "doc_id": "id"}).join(touched, KEYS, "left"))
    d = with_variant(stored.filter("_touched")).select(*KEYS, "doc", F.coalesce(doc_version(), F.lit(UNVERSIONED)).alias("_dver"))
    log = ch.select(
        *events([F.col("table_name"), F.col("id")], F.col("offset"), F.col("op") == "d", F.col("version"),
                F.lit(None).cast("string")),
        F.expr("try_variant_get(try_parse_json(text), '$.after', 'map<string,variant>')").alias("_fields"),
        "topic", "partition")
    start = d.select(*events([F.col("table_name"), F.col("id")], F.lit(-1), F.lit(False), F.col("_dver"),
                             F.lit(None).cast("string")),
                     F.lit(None).cast("map<string,variant>").alias("_fields"),
                     F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition"))
    # Redelivered records are dropped inside the classifier's key-bucket exchange.
    checked = change_outcomes(log.unionByName(start), once_per=["topic", "partition"])
    last_del = checked.filter(F.col("_del")).groupBy(*KEYS).agg(F.max("_pos").alias("_last_del"))
    accepted = (checked.filter(F.col("outcome").isin("inserted", "updated"))
                .join(last_del, KEYS, "left")
                .filter(F.col("_last_del").isNull() | (F.col("_pos") > F.col("_last_del"))))
    changed = accepted.select(*KEYS, "_pos", "_ver", F.explode("_fields").alias("name", "value")).select(
        *KEYS, "_pos",
        F.when(F.col("name") == "id", F.lit("_id")).otherwise(F.col("name")).alias("name"),
        _document_value(F.col("name"), F.col("value")).alias("json"))
    stamps = accepted.select(*KEYS, "_pos", F.lit("_source_ts").alias("name"), _json_string(iso_text(F.col("_ver"))).alias("json"))
    kept = (d.join(last_del, KEYS, "left_anti")
            .select(*KEYS, F.lit(-1).cast("bigint").alias("_pos"),
                    F.explode(F.expr("try_variant_get(doc, '$', 'map<string,variant>')")).alias("name", "value"))
            .select(*KEYS, "_pos", "name", F.to_json("value").alias("json")))
    fields = (changed.unionByName(stamps).unionByName(kept)
              .groupBy(*KEYS, "name").agg(F.max_by("json", "_pos").alias("json")))
    merged = (fields.groupBy(*KEYS).agg(F.array_sort(F.collect_list(F.struct("name", "json"))).alias("fs"))
            .select(*KEYS, F.concat(F.lit("{"), F.array_join(F.transform("fs", lambda f: F.concat(
                _json_string(f["name"]), F.lit(":"), f["json"])), ","), F.lit("}")).alias("body")))
    return stored.filter("_touched is null").select(*KEYS, "body").unionByName(merged)
