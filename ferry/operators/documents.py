"""The target's documents: reading the store's JSON bodies and writing rows in document form.

Bodies are parsed once into a VARIANT (``try_parse_json``), from which fields are read by
constant paths. A VARIANT keeps each field's JSON type, so a checker can tell a number from
numeric text, a null from an absent field, and find fields no source column declares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.functions import is_decimal_text, iso_text, parse_instant
from ferry.spec import AS_OF, TABLES, TableSpec

DOC_KEY = ["collection", "doc_id"]
NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


# Column metadata marking a documents frame as already one row per (collection, doc_id). Spark keeps
# field metadata in the Parquet footer, so a table written once de-duplicated stays marked.
UNIQUE_MARK = "ferry.unique_per_collection"


def is_unique(docs: DataFrame) -> bool:
    return bool(docs.schema["doc_id"].metadata.get(UNIQUE_MARK))


def distinct_docs(docs: DataFrame) -> DataFrame:
    """One document per (collection, doc_id); exported repeats are identical copies.

    A frame already marked unique (see ``write_distinct_docs``) is returned as it is, so checks
    that share one de-duplicated export do not shuffle it again.
    """
    if is_unique(docs):
        return docs
    return docs.dropDuplicates(DOC_KEY)


def write_distinct_docs(docs: DataFrame, path: str) -> DataFrame:
    """De-duplicate the export once, write it partitioned by collection, and read it back marked
    unique; per-collection checks then prune partitions instead of scanning the whole export."""
    d = docs.dropDuplicates(DOC_KEY).select(
        "collection", F.col("doc_id").alias("doc_id", metadata={UNIQUE_MARK: True}), "body")
    d.write.partitionBy("collection").parquet(path)
    out = docs.sparkSession.read.parquet(path)
    return out.select("collection", F.col("doc_id").alias("doc_id", metadata={UNIQUE_MARK: True}), "body")


def with_variant(docs: DataFrame, body: str = "body") -> DataFrame:
    return docs.withColumn("doc", F.expr(f"try_parse_json({body})"))


def distinct_fields(docs: DataFrame, **fields: Column) -> DataFrame:
    """The key and only the given fields (read from ``doc``) of each document, once per document.

    Fields are taken out before repeats are removed, so bodies are not shuffled.
    """
    read = with_variant(docs).select(*DOC_KEY, *[value.alias(name) for name, value in fields.items()])
    return read if is_unique(docs) else read.dropDuplicates(DOC_KEY)


def field(name: str, doc: str = "doc") -> Column:
    """The field as a VARIANT: SQL NULL when absent, a VARIANT null when JSON null."""
    return F.expr(f"variant_get({doc}, '$.{name}')")


def field_present(name: str, doc: str = "doc") -> Column:
    return field(name, doc).isNotNull()


def field_is_null(name: str, doc: str = "doc") -> Column:
    return F.coalesce(F.expr(f"is_variant_null(variant_get({doc}, '$.{name}'))"), F.lit(False))


def field_type(name: str, doc: str = "doc") -> Column:
    """JSON type of the field: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID, OBJECT<…>, …"""
    return F.expr(f"schema_of_variant(variant_get({doc}, '$.{name}'))")


def field_text(name: str, doc: str = "doc") -> Column:
    """The field rendered as text (a string's content, a number's digits); null if null/absent."""
    return F.expr(f"try_variant_get({doc}, '$.{name}', 'string')")


def field_is_number(name: str, doc: str = "doc") -> Column:
    t = field_type(name, doc)
    return t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL")


def field_number(name: str, dtype: str = "decimal(38,10)", doc: str = "doc") -> Column:
    """A JSON number or numeric text as a decimal, rounded half up to ``dtype``; else null."""
    txt = F.trim(field_text(name, doc))
    ok = field_is_number(name, doc) | ((field_type(name, doc) == "STRING") & is_decimal_text(txt))
    return F.when(ok, txt.try_cast("decimal(38,10)").try_cast(dtype))


def field_instant(name: str, doc: str = "doc") -> Column:
    """ISO text with '+00:00' or 'Z', 'T' or space, fraction optional, as an instant; else null."""
    return F.when(field_type(name, doc) == "STRING", parse_instant(field_text(name, doc)))


def doc_version(doc: str = "doc") -> Column:
    """The document's version, ``_source_ts`` read as an instant; null when absent or unreadable."""
    return field_instant("_source_ts", doc)


def versioned_docs(docs: DataFrame) -> DataFrame:
    """Distinct documents as (table_name, id, version, body)."""
    return with_variant(distinct_docs(docs)).select(
        F.col("collection").alias("table_name"),
        F.col("doc_id").alias("id"),
        doc_version().alias("version"),
        "body",
    )


ORDER_FIELDS = ["customer_id", "status", "total_amount", "created_at", "updated_at"]


def parse_orders_documents(docs: DataFrame) -> DataFrame:
    """Typed rows of the orders collection, accepting the store's mixed spellings."""
    known = ["_id", "_source_ts", "id"] + ORDER_FIELDS
    d = with_variant(distinct_docs(docs.filter(F.col("collection") == "orders")))
    unknown = F.array_sort(
        F.filter(F.coalesce(F.json_object_keys("body"), F.array().cast("array<string>")),
                 lambda k: ~k.isin(*known))
    )
    return d.select(
        F.col("doc_id").alias("id"),
        F.when(field_is_number("customer_id") | (field_type("customer_id") == "STRING"),
               field_text("customer_id").try_cast("bigint")).alias("customer_id"),
        F.when(field_type("status") == "STRING", field_text("status")).alias("status"),
        field_number("total_amount", "decimal(12,2)").alias("total_amount"),
        field_instant("created_at").alias("created_at"),
        field_instant("updated_at").alias("updated_at"),
        field_instant("_source_ts").alias("source_ts"),
        unknown.alias("unknown_fields"),
    )


def version_of(spec: TableSpec, as_of=AS_OF) -> Column:
    """A source row's version: the first non-null version column, else ``as_of``."""
    return F.coalesce(*[F.col(c) for c in spec.version_cols], F.lit(as_of))


def to_document_columns(spec: TableSpec, as_of=AS_OF) -> list[Column]:
    """Document form of a source row: ``_id``, money as double, instants as ISO text, ``_source_ts``."""
    cols = []
    for c in spec.columns:
        v = F.col(c.name)
        if c.name == spec.key:
            cols.append(v.alias("_id"))
        elif c.kind == "money":
            cols.append(v.cast("double").alias(c.name))
        elif c.kind == "time":
            cols.append(iso_text(v).alias(c.name))
        else:
            cols.append(v.alias(c.name))
    cols.append(iso_text(version_of(spec, as_of)).alias("_source_ts"))
    return cols


def to_documents(df: DataFrame, spec: TableSpec, as_of=AS_OF) -> DataFrame:
    return df.select(*to_document_columns(spec, as_of))


def document_json(spec: TableSpec, as_of=AS_OF) -> Column:
    """The row as one JSON document; null columns are written as JSON null, not dropped."""
    return F.to_json(F.struct(*to_document_columns(spec, as_of)), {"ignoreNullFields": "false"})


def image_json(table: Column, image: Column, version: Column) -> Column:
    """A typed image of any table (``table`` is its name) as that table's JSON document; else null."""
    out = F.lit(None).cast("string")
    for name, spec in TABLES.items():
        fields = [(image[c.name].cast("double") if c.kind == "money" else iso_text(image[c.name]) if c.kind == "time" else image[c.name])
                  .alias("_id" if c.name == spec.key else c.name) for c in spec.columns]
        out = F.when(table == name, F.to_json(F.struct(*fields, iso_text(version).alias("_source_ts")), {"ignoreNullFields": "false"})).otherwise(out)
    return out


def table_documents(name: str, df: DataFrame, as_of=AS_OF) -> DataFrame:
    spec = TABLES[name]
    return df.select(
        F.lit(name).alias("table_name"),
        F.col(spec.key).alias("id"),
        version_of(spec, as_of).alias("source_ts"),
        document_json(spec, as_of).alias("document"),
    )


def write_documents(docs: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "append") -> int:
    """Write documents and report how many rows the write itself produced.

    The count is an observed metric of the writing job, not a second pass over the data.
    """
    from pyspark.sql import Observation

    seen = Observation("documents_written")
    writer = docs.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(seen.get["rows"])


def document_image(doc: str = "doc") -> Column:
    """A document's fields as the typed image struct of every table's columns (``_id`` as id).

    Numbers and numeric text give integers and money, ISO text gives instants, strings give text;
    absent, null and unreadable fields are null.
    """
    from ferry.spec import image_columns

    fields = []
    for c in image_columns():
        name = "_id" if c.name == "id" else c.name
        if c.kind == "int":
            v = field_number(name, "decimal(38,0)", doc).cast(c.dtype)
        elif c.kind == "money":
            v = field_number(name, c.dtype, doc)
        elif c.kind == "time":
            v = field_instant(name, doc)
        else:
            v = F.when(field_type(name, doc) == "STRING", field_text(name, doc))
        fields.append(v.alias(c.name))
    return F.struct(*fields)
