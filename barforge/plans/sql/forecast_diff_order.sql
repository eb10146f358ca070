-- Differencing order by repeated KPSS level tests at 5% (lag 1, valid for 19 <= m <= 75).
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
), x AS (
    SELECT symbol, event_ts, unnest(past_30) AS y, unnest(range(1, 31)) AS t FROM feats
), x1 AS (
    SELECT symbol, event_ts, t, y - lag(y) OVER (PARTITION BY symbol, event_ts ORDER BY t) AS y FROM x
), series AS (
    SELECT 0 AS level, symbol, event_ts, t, y FROM x
    UNION ALL SELECT 1, symbol, event_ts, t, y FROM x1 WHERE y IS NOT NULL
), e AS (
    SELECT *, y - avg(y) OVER (PARTITION BY level, symbol, event_ts) AS e FROM series
), s AS (
    SELECT *, sum(e) OVER (PARTITION BY level, symbol, event_ts ORDER BY t) AS s,
        lag(e) OVER (PARTITION BY level, symbol, event_ts ORDER BY t) AS e_lag FROM e
), stat AS (
    SELECT level, symbol, event_ts, count(*) AS m,
        max(y) - min(y) <= 1e-9 * greatest(abs(max(y)), abs(min(y))) AS flat,
        sum(s * s) / (count(*) * count(*) * (sum(e * e) / count(*) + 2.0 / count(*) * 0.5 * sum(e * e_lag))) AS eta
    FROM s GROUP BY level, symbol, event_ts
), levels AS (
    SELECT a.symbol, a.event_ts, a.flat AS c0, a.eta AS eta0, b.flat AS c1, b.eta AS eta1
    FROM stat a JOIN stat b ON a.symbol = b.symbol AND a.event_ts = b.event_ts AND a.level = 0 AND b.level = 1
)
SELECT symbol, event_ts,
    (CASE WHEN c0 OR eta0 <= 0.463 THEN 0 WHEN c1 OR eta1 <= 0.463 THEN 1 ELSE 2 END)::INTEGER AS d,
    CASE WHEN NOT c0 THEN eta0 END AS kpss_level
FROM levels
