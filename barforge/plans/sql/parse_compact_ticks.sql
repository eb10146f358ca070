-- Every tick message read against the compact four-field schema, unfiltered.
WITH m AS (
    SELECT DISTINCT topic, "partition", "offset", "key", value, "timestamp" FROM tick_msgs
), j AS (
    SELECT "partition", "offset", decode("key", 'replace') AS symbol_key,
        try_cast(decode(value, 'replace') AS JSON) AS j, "timestamp" AT TIME ZONE 'UTC' AS broker_ts
    FROM m
)
SELECT "partition", "offset", symbol_key,
    CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN j ->> '$.symbol' END AS symbol,
    CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (j ->> '$.price')::DOUBLE END AS price,
    CASE WHEN json_type(j, '$.quantity') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (j ->> '$.quantity')::DOUBLE END AS quantity,
    CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN (j ->> '$.timestamp')::BIGINT END AS "timestamp",
    CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN make_timestamp((j ->> '$.timestamp')::BIGINT * 1000) END AS event_ts,
    broker_ts
FROM j
