-- Latest close per watched symbol.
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
),
watch AS (
    SELECT upper(symbol) AS symbol, min(list_pos) AS list_pos FROM watchlist
    WHERE symbol IS NOT NULL AND symbol <> '' GROUP BY upper(symbol)
),
known AS (
    SELECT "partition", "offset", "timestamp", upper(symbol) AS symbol, event_ts, open, high, low, close, vol
    FROM bars WHERE upper(symbol) IN (SELECT symbol FROM watch)
),
bview AS (
    SELECT "partition", "offset", "timestamp", symbol, event_ts AS t, open, high, low, close
    FROM known WHERE event_ts IS NOT NULL
),
rbars AS (
    SELECT symbol, t, open, high, low, close,
        row_number() OVER (PARTITION BY symbol ORDER BY t DESC)::INTEGER AS rn
    FROM (
        SELECT * FROM bview
        QUALIFY row_number() OVER (PARTITION BY symbol, t ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
    )
    QUALIFY rn <= 100
)
SELECT symbol, t, close FROM rbars WHERE rn = 1
