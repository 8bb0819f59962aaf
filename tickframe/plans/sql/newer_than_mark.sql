-- Typed 5-minute feed rows later than their ticker's stored mark.
WITH ifeed AS (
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
imarks AS (SELECT Ticker, max(Datetime) AS M FROM intraday_bars GROUP BY Ticker)
SELECT f.fetch_id, f.Ticker, f.T AS Datetime, f.Open, f.High, f.Low, f.Close, f.Volume, f.interval, f.period, f.fetched_at
FROM ifeed f LEFT JOIN imarks m ON m.Ticker = f.Ticker
WHERE f.T IS NOT NULL AND f.interval = '5m' AND (m.M IS NULL OR f.T > m.M)
