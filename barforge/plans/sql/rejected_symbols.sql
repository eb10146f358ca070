-- Bar and forecast records not routed to a watched symbol.
WITH watch AS (
    SELECT upper(symbol) AS symbol, min(list_pos) AS list_pos FROM watchlist
    WHERE symbol IS NOT NULL AND symbol <> '' GROUP BY upper(symbol)
),
records AS (
    SELECT DISTINCT topic, "partition", "offset",
        json_type(try_cast(decode(value, 'replace') AS JSON)) = 'OBJECT' AS is_object,
        CASE WHEN json_type(try_cast(decode(value, 'replace') AS JSON), '$.symbol') = 'VARCHAR'
            THEN try_cast(decode(value, 'replace') AS JSON) ->> '$.symbol' END AS symbol
    FROM (SELECT topic, "partition", "offset", value FROM bar_msgs
          UNION ALL SELECT topic, "partition", "offset", value FROM forecast_msgs)
)
SELECT * FROM (
    SELECT topic, "partition", "offset", CASE WHEN coalesce(is_object, false) THEN symbol END AS symbol,
        CASE WHEN NOT coalesce(is_object, false) THEN 'not_json'
             WHEN symbol IS NULL THEN 'missing'
             WHEN symbol = '' THEN 'empty'
             WHEN upper(symbol) NOT IN (SELECT symbol FROM watch) THEN 'unknown' END AS reason
    FROM records
) WHERE reason IS NOT NULL
