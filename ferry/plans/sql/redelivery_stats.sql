-- Records, positions and redeliveries per topic partition.
SELECT topic, "partition", sum(c)::BIGINT AS records, count(*)::BIGINT AS positions,
       count(*) FILTER (WHERE c > 1)::BIGINT AS redelivered, (sum(c) - count(*))::BIGINT AS extra_copies
FROM (SELECT topic, "partition", "offset", count(*) AS c FROM change_records GROUP BY ALL) GROUP BY topic, "partition"
