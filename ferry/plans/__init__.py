"""Jobs: each function takes (spark, data_dir) — a folder of Parquet tables — and returns a
DataFrame. Jobs that maintain a target also write it under the session's shared folder."""
