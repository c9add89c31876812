-- Lag of the replication consumer per table-topic partition, plus a total row.
WITH c AS (SELECT topic, "partition", max(committed_offset) AS co FROM committed_offsets
           WHERE group_id = 'replicator-main' GROUP BY ALL),
p AS (SELECT DISTINCT topic, "partition", "offset" FROM change_records WHERE starts_with(topic, 'postgres.public.')),
per AS (SELECT p.topic, p."partition", (max("offset") + 1)::BIGINT AS end_offset, max(c.co)::BIGINT AS committed_offset,
               count(*) FILTER (WHERE c.co IS NULL OR "offset" >= c.co)::BIGINT AS lag
        FROM p LEFT JOIN c USING (topic, "partition") GROUP BY p.topic, p."partition")
SELECT * FROM per
UNION ALL SELECT NULL, NULL, NULL, NULL, sum(lag)::BIGINT FROM per
