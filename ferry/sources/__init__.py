"""Readers for the replication inputs, each with a declared schema."""

from ferry.sources.tables import (
    CHANGE_RECORDS_SCHEMA,
    COMMITTED_OFFSETS_SCHEMA,
    COPY_LEDGER_SCHEMA,
    REPLICA_DOCS_SCHEMA,
    read_change_records,
    read_committed_offsets,
    read_copy_ledger,
    read_extract,
    read_extracts,
    read_replica_docs,
)

__all__ = [
    "CHANGE_RECORDS_SCHEMA",
    "COMMITTED_OFFSETS_SCHEMA",
    "COPY_LEDGER_SCHEMA",
    "REPLICA_DOCS_SCHEMA",
    "read_change_records",
    "read_committed_offsets",
    "read_copy_ledger",
    "read_extract",
    "read_extracts",
    "read_replica_docs",
]
