-- Hourly bars per event type.
SELECT event_type AS symbol, date_trunc('hour', ts) AS hour,
       arg_min(value, (ts, event_id, value)) AS open, max(value) AS high, min(value) AS low,
       arg_max(value, (ts, event_id, value)) AS close, CAST(count(*) AS DOUBLE) AS volume,
       CAST(count(DISTINCT user_id) AS DOUBLE) AS open_interest
FROM events
WHERE event_type IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL
GROUP BY 1, 2
