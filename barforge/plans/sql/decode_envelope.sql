-- Key and value bytes of every tick message as text, with the broker time.
SELECT DISTINCT "partition", "offset",
    decode("key", 'replace') AS symbol_key,
    decode(value, 'replace') AS json_str,
    "timestamp" AT TIME ZONE 'UTC' AS broker_ts
FROM tick_msgs
