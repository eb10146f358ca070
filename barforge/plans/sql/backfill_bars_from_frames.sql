-- One-second OHLCV bars rebuilt from trade frames; a repeated frame counts twice.
WITH n AS (
WITH j AS (
    SELECT frame_id, recv_ts, try_cast(payload AS JSON) AS j FROM exchange_msgs
)
SELECT frame_id,
    CASE WHEN json_type(j, '$.s') = 'VARCHAR' THEN j ->> '$.s' END AS symbol,
    CASE WHEN json_type(j, '$.p') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (j ->> '$.p')::DOUBLE
         WHEN json_type(j, '$.p') = 'VARCHAR' THEN try_cast(j ->> '$.p' AS DOUBLE) END AS price,
    CASE WHEN json_type(j, '$.q') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (j ->> '$.q')::DOUBLE
         WHEN json_type(j, '$.q') = 'VARCHAR' THEN try_cast(j ->> '$.q' AS DOUBLE) END AS quantity,
    CASE WHEN json_type(j, '$.E') IN ('BIGINT', 'UBIGINT') THEN (j ->> '$.E')::BIGINT END AS event_time,
    CASE WHEN json_type(j, '$.T') IN ('BIGINT', 'UBIGINT') THEN (j ->> '$.T')::BIGINT END AS trade_time,
    CASE WHEN json_type(j, '$.t') IN ('BIGINT', 'UBIGINT') THEN (j ->> '$.t')::BIGINT END AS trade_id,
    CASE WHEN json_type(j, '$.m') = 'BOOLEAN' THEN (j ->> '$.m')::BOOLEAN END AS is_buyer_maker,
    epoch_us(recv_ts) // 1000 AS ingest_time
FROM j WHERE json_type(j) = 'OBJECT'
), t AS (
    SELECT symbol, price, quantity, trade_id, make_timestamp(event_time * 1000) AS ts FROM n
    WHERE symbol IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL AND trade_time IS NOT NULL
      AND trade_id IS NOT NULL AND is_buyer_maker IS NOT NULL AND event_time IS NOT NULL
), b AS (
    SELECT symbol, price, quantity, trade_id,
        make_timestamp(epoch_us(ts) - ((epoch_us(ts) % 1000000) + 1000000) % 1000000 + 1000000) AS event_ts
    FROM t
)
SELECT symbol, event_ts,
    arg_min(price, (trade_id, price)) AS open, max(price) AS high, min(price) AS low,
    arg_max(price, (trade_id, price)) AS close, sum(quantity) AS vol
FROM b GROUP BY symbol, event_ts
