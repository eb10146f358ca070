-- One current row per (symbol, bar end) from the bar topic.
WITH bar_m AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM bar_msgs
), bar_j AS (
    SELECT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp",
        try_cast(decode(value, 'replace') AS JSON) AS j
    FROM bar_m
), bars AS (
    SELECT topic, "partition", "offset", "timestamp",
        CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN j ->> '$.symbol' END AS symbol,
        CASE WHEN json_type(j, '$.event_ts') = 'VARCHAR' THEN try_cast(j ->> '$.event_ts' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS event_ts,
        CASE WHEN json_type(j, '$.open') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (j ->> '$.open')::DOUBLE END AS open,
        CASE WHEN json_type(j, '$.high') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (j ->> '$.high')::DOUBLE END AS high,
        CASE WHEN json_type(j, '$.low') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (j ->> '$.low')::DOUBLE END AS low,
        CASE WHEN json_type(j, '$.close') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (j ->> '$.close')::DOUBLE END AS close,
        CASE WHEN json_type(j, '$.vol') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (j ->> '$.vol')::DOUBLE END AS vol
    FROM bar_j WHERE json_type(j) = 'OBJECT'
)
SELECT symbol, event_ts, arg_max(open, ("timestamp", "partition", "offset")) AS open,
    arg_max(high, ("timestamp", "partition", "offset")) AS high,
    arg_max(low, ("timestamp", "partition", "offset")) AS low,
    arg_max(close, ("timestamp", "partition", "offset")) AS close,
    arg_max(vol, ("timestamp", "partition", "offset")) AS vol,
    count(*)::BIGINT AS revisions
FROM bars WHERE symbol IS NOT NULL AND event_ts IS NOT NULL
GROUP BY symbol, event_ts
