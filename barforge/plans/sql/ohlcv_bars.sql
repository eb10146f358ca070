-- One-second OHLCV bars per symbol as sent, labelled by bar end.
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
