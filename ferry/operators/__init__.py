"""DataFrame operators: decode the change log, fold it into tables, copy snapshots, reconcile."""
