-- The landed daily feed, typed; rows without a readable date left out.
WITH dfeed AS (
  SELECT Ticker,
         CASE WHEN regexp_matches(Date, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(Date, 1, 10) AS DATE) END AS D,
         CASE WHEN lower(Open::VARCHAR) IN ('nan', '-nan') THEN NULL ELSE Open END AS Open,
         CASE WHEN lower(High::VARCHAR) IN ('nan', '-nan') THEN NULL ELSE High END AS High,
         CASE WHEN lower(Low::VARCHAR) IN ('nan', '-nan') THEN NULL ELSE Low END AS Low,
         CASE WHEN lower(Close::VARCHAR) IN ('nan', '-nan') THEN NULL ELSE Close END AS Close,
         CASE WHEN lower(Volume::VARCHAR) IN ('nan', '-nan', 'inf', '-inf') THEN NULL ELSE TRY_CAST(trunc(Volume) AS BIGINT) END AS Volume,
         batch_id, landed_at, Date AS raw
  FROM daily_feed)
SELECT Ticker, D AS Date, Open, High, Low, Close, Volume, batch_id, landed_at FROM dfeed WHERE D IS NOT NULL
