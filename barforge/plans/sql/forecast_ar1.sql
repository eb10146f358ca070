-- Least-squares AR(1) with intercept over every full 30-bar window.
WITH feats AS (
WITH b AS (
WITH v AS (
SELECT * FROM (
WITH m AS (
    SELECT DISTINCT topic, "partition", "offset", value FROM tick_msgs
), j AS (
    SELECT "partition", "offset", try_cast(decode(value, 'replace') AS JSON) AS j FROM m
)
SELECT "partition", "offset",
    CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN j ->> '$.symbol' END AS symbol,
    CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (j ->> '$.price')::DOUBLE END AS price,
    CASE WHEN json_type(j, '$.quantity') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (j ->> '$.quantity')::DOUBLE END AS quantity,
    CASE WHEN json_type(j, '$.trade_time') IN ('BIGINT', 'UBIGINT') THEN (j ->> '$.trade_time')::BIGINT END AS trade_time,
    CASE WHEN json_type(j, '$.trade_id') IN ('BIGINT', 'UBIGINT') THEN (j ->> '$.trade_id')::BIGINT END AS trade_id,
    CASE WHEN json_type(j, '$.is_buyer_maker') = 'BOOLEAN' THEN (j ->> '$.is_buyer_maker')::BOOLEAN END AS is_buyer_maker,
    CASE WHEN json_type(j, '$.event_time') IN ('BIGINT', 'UBIGINT') THEN make_timestamp((j ->> '$.event_time')::BIGINT * 1000) END AS event_ts,
    CASE WHEN json_type(j, '$.ingest_time') IN ('BIGINT', 'UBIGINT') THEN make_timestamp((j ->> '$.ingest_time')::BIGINT * 1000) END AS ingest_ts
FROM j
) p
WHERE symbol IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
  AND trade_time IS NOT NULL AND trade_id IS NOT NULL AND is_buyer_maker IS NOT NULL
), t AS (
    SELECT symbol, price, quantity, trade_id,
        make_timestamp(epoch_us(event_ts) - ((epoch_us(event_ts) % 1000000) + 1000000) % 1000000 + 1000000) AS event_ts
    FROM v WHERE event_ts IS NOT NULL
)
SELECT symbol, event_ts,
    arg_min(price, (trade_id, price)) AS open, max(price) AS high, min(price) AS low,
    arg_max(price, (trade_id, price)) AS close, sum(quantity) AS vol
FROM t GROUP BY symbol, event_ts
), w AS (
    SELECT x.symbol, x.event_ts AS last_bar_ts,
        list(y.close ORDER BY y.event_ts) AS closes, avg(y.close) AS sma, stddev_samp(y.close) AS vol, count(*) AS n
    FROM b x JOIN b y ON x.symbol = y.symbol
        AND y.event_ts BETWEEN x.event_ts - INTERVAL 29 SECOND AND x.event_ts
    GROUP BY x.symbol, x.event_ts
)
SELECT symbol, last_bar_ts + INTERVAL 1 SECOND AS event_ts, last_bar_ts,
    closes AS past_30, sma AS sma_30, vol AS vol_30
FROM w WHERE n = 30
), pairs AS (
    SELECT symbol, event_ts, past_30, unnest(past_30[1:29]) AS z, unnest(past_30[2:30]) AS y FROM feats
), coef AS (
    SELECT symbol, event_ts, any_value(past_30) AS past_30,
        CASE WHEN min(z) <> max(z) THEN regr_slope(y, z) END AS b,
        CASE WHEN min(z) <> max(z) THEN regr_intercept(y, z) END AS a
    FROM pairs GROUP BY symbol, event_ts
), steps AS (
    SELECT symbol, event_ts, a, b, past_30[30] AS x30, unnest(range(0, 30)) AS k FROM coef
), geo AS (
    SELECT *, sum(pow(b, k)) OVER (PARTITION BY symbol, event_ts ORDER BY k) AS s FROM steps
)
SELECT symbol, event_ts, any_value(a) AS a, any_value(b) AS b,
    list(CASE WHEN a IS NULL THEN 'NaN'::DOUBLE ELSE pow(b, k + 1) * x30 + a * s END ORDER BY k) AS forecast
FROM geo GROUP BY symbol, event_ts
