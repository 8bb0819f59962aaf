-- The intraday bars an ingest appends for the first 50 tickers.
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
universe AS (SELECT DISTINCT Ticker FROM tickers WHERE Ticker IS NOT NULL ORDER BY Ticker LIMIT 50),
imarks AS (SELECT Ticker, max(Datetime) AS M FROM intraday_bars GROUP BY Ticker),
due AS (SELECT f.* FROM ifeed f JOIN universe u ON u.Ticker = f.Ticker LEFT JOIN imarks m ON m.Ticker = f.Ticker
        WHERE f.T IS NOT NULL AND f.interval = '5m' AND f.T >= TIMESTAMPTZ '2026-12-05 00:00:00+00'
          AND (m.M IS NULL OR f.T > m.M))
SELECT Ticker, T AS Datetime, Open, High, Low, Close, Volume, TIMESTAMPTZ '2026-12-12 00:00:00+00' AS Updated
FROM (SELECT *, row_number() OVER (PARTITION BY Ticker, T ORDER BY fetched_at DESC, Close DESC NULLS LAST, Open DESC NULLS LAST,
             High DESC NULLS LAST, Low DESC NULLS LAST, Volume DESC NULLS LAST, fetch_id DESC) AS rn FROM due)
WHERE rn = 1
