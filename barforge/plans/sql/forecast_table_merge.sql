-- Newest forecast per (symbol, window time).
WITH fc_m AS (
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
)
SELECT symbol, t, past_30, sma_30, vol_30, forecast, coalesce(bar_duration_seconds, 1) AS bar_duration_seconds FROM (
    SELECT *, coalesce(event_ts, window_end_time) AS t FROM fcs
    WHERE symbol IS NOT NULL AND coalesce(event_ts, window_end_time) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, coalesce(event_ts, window_end_time)
        ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
)
