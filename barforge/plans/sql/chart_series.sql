-- Candles then forecast points per symbol with bars.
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
fc_m AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM forecast_msgs
), fc_j AS (
    SELECT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp",
        try_cast(decode(value, 'replace') AS JSON) AS j
    FROM fc_m
), fcs AS (
    SELECT topic, "partition", "offset", "timestamp",
        CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN j ->> '$.symbol' END AS symbol,
        CASE WHEN json_type(j, '$.event_ts') = 'VARCHAR' THEN try_cast(j ->> '$.event_ts' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS event_ts,
        CASE WHEN json_type(j, '$.window_end_time') = 'VARCHAR' THEN try_cast(j ->> '$.window_end_time' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS window_end_time,
        CASE WHEN json_type(j, '$.past_30') = 'ARRAY' THEN try_cast(j -> '$.past_30' AS DOUBLE[]) END AS past_30,
        CASE WHEN json_type(j, '$.sma_30') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (j ->> '$.sma_30')::DOUBLE WHEN json_type(j, '$.sma_30') = 'VARCHAR' AND j ->> '$.sma_30' = 'NaN' THEN 'NaN'::DOUBLE END AS sma_30,
        CASE WHEN json_type(j, '$.vol_30') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (j ->> '$.vol_30')::DOUBLE WHEN json_type(j, '$.vol_30') = 'VARCHAR' AND j ->> '$.vol_30' = 'NaN' THEN 'NaN'::DOUBLE END AS vol_30,
        CASE WHEN json_type(j, '$.forecast') = 'ARRAY' THEN try_cast(j -> '$.forecast' AS DOUBLE[]) END AS forecast,
        CASE WHEN json_type(j, '$.bar_duration_seconds') IN ('BIGINT', 'UBIGINT') THEN (j ->> '$.bar_duration_seconds')::BIGINT END AS bar_duration_seconds
    FROM fc_j WHERE json_type(j) = 'OBJECT'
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
),
fview AS (
    SELECT "partition", "offset", "timestamp", upper(symbol) AS symbol, forecast AS forecast_values,
        coalesce(event_ts, window_end_time) AS last_actual_time,
        coalesce(bar_duration_seconds, 1) AS bar_duration_seconds
    FROM fcs WHERE upper(symbol) IN (SELECT symbol FROM watch)
),
rfcs AS (
    SELECT symbol, last_actual_time, forecast_values, bar_duration_seconds,
        row_number() OVER (PARTITION BY symbol ORDER BY last_actual_time DESC)::INTEGER AS rn
    FROM (
        SELECT * FROM fview WHERE last_actual_time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY symbol, last_actual_time ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
    )
    QUALIFY rn <= 60
),
lfc AS (SELECT symbol, last_actual_time, forecast_values, bar_duration_seconds FROM rfcs WHERE rn = 1),
timeline AS (
    SELECT symbol, (i - 1)::INTEGER AS i,
        last_actual_time + to_seconds(i * bar_duration_seconds) AS t,
        last_actual_time + to_seconds((i - 1) * bar_duration_seconds) AS target_ts,
        forecast_values[i] AS value
    FROM lfc, range(1, len(forecast_values) + 1) r(i)
    WHERE forecast_values IS NOT NULL
)
SELECT symbol, 'Actual' AS series, t, open, high, low, close,
    (CASE WHEN close > open THEN 1 WHEN close < open THEN -1 WHEN close = open THEN 0 END)::INTEGER AS direction,
    NULL::DOUBLE AS value
FROM rbars
UNION ALL
SELECT symbol, 'Forecast', t, NULL, NULL, NULL, NULL, NULL::INTEGER, value
FROM timeline WHERE symbol IN (SELECT symbol FROM rbars)
