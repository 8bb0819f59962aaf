-- Unreadable feed rows counted per source, batch or fetch, and reason.
WITH dfeed AS (
  SELECT Ticker,
         CASE WHEN regexp_matches(Date, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(Date, 1, 10) AS DATE) END AS D,
         CASE WHEN lower(Open::VARCHAR) IN ('nan', '-nan') THEN NULL ELSE Open END AS Open,
         CASE WHEN lower(High::VARCHAR) IN ('nan', '-nan') THEN NULL ELSE High END AS High,
         CASE WHEN lower(Low::VARCHAR) IN ('nan', '-nan') THEN NULL ELSE Low END AS Low,
         CASE WHEN lower(Close::VARCHAR) IN ('nan', '-nan') THEN NULL ELSE Close END AS Close,
         CASE WHEN lower(Volume::VARCHAR) IN ('nan', '-nan', 'inf', '-inf') THEN NULL ELSE TRY_CAST(trunc(Volume) AS BIGINT) END AS Volume,
         batch_id, landed_at, Date AS raw
  FROM daily_feed),
ifeed AS (
  SELECT fetch_id, Ticker,
         CASE WHEN regexp_matches(Datetime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$')
              THEN TRY_CAST(replace(Datetime, 'T', ' ') AS TIMESTAMPTZ) END AS T,
         CASE WHEN lower(Open::VARCHAR) IN ('nan', '-nan') THEN NULL ELSE Open END AS Open,
         CASE WHEN lower(High::VARCHAR) IN ('nan', '-nan') THEN NULL ELSE High END AS High,
         CASE WHEN lower(Low::VARCHAR) IN ('nan', '-nan') THEN NULL ELSE Low END AS Low,
         CASE WHEN lower(Close::VARCHAR) IN ('nan', '-nan') THEN NULL ELSE Close END AS Close,
         CASE WHEN lower(Volume::VARCHAR) IN ('nan', '-nan', 'inf', '-inf') THEN NULL ELSE TRY_CAST(trunc(Volume) AS BIGINT) END AS Volume,
         interval, period, fetched_at, Datetime AS raw
  FROM intraday_feed),
rej AS (
SELECT 'daily_feed' AS source, batch_id AS source_id, Ticker, raw, 'bad_date' AS reason FROM dfeed WHERE D IS NULL
UNION ALL
SELECT 'intraday_feed', fetch_id, Ticker, raw, 'bad_date' FROM ifeed WHERE T IS NULL)
SELECT source, source_id, reason, count(*)::BIGINT AS Rows, count(DISTINCT Ticker)::BIGINT AS Tickers
FROM rej GROUP BY source, source_id, reason
