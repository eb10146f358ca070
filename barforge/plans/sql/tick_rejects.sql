-- Tick messages that validation drops, with the first reason.
WITH m AS (
    SELECT DISTINCT topic, "partition", "offset", value FROM tick_msgs
), j AS (
    SELECT "partition", "offset", value, decode(value, 'replace') AS raw,
        try_cast(decode(value, 'replace') AS JSON) AS j FROM m
), f AS (
    SELECT "partition", "offset", value, raw, json_type(j) AS jt,
        CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN j ->> '$.symbol' END AS symbol,
        CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 1 END AS price,
        CASE WHEN json_type(j, '$.quantity') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 1 END AS quantity,
        CASE WHEN json_type(j, '$.trade_time') IN ('BIGINT', 'UBIGINT') THEN 1 END AS trade_time,
        CASE WHEN json_type(j, '$.trade_id') IN ('BIGINT', 'UBIGINT') THEN 1 END AS trade_id,
        CASE WHEN json_type(j, '$.is_buyer_maker') = 'BOOLEAN' THEN 1 END AS is_buyer_maker
    FROM j
), r AS (
    SELECT "partition", "offset", raw,
        CASE WHEN value IS NULL THEN 'null_value'
             WHEN jt IS DISTINCT FROM 'OBJECT' THEN 'not_json'
             WHEN symbol IS NULL THEN 'missing_symbol'
             WHEN price IS NULL THEN 'missing_price'
             WHEN quantity IS NULL THEN 'missing_quantity'
             WHEN trade_time IS NULL THEN 'missing_trade_time'
             WHEN trade_id IS NULL THEN 'missing_trade_id'
             WHEN is_buyer_maker IS NULL THEN 'missing_is_buyer_maker' END AS reason
    FROM f
)
SELECT "partition", "offset", reason, raw FROM r WHERE reason IS NOT NULL
