-- The daily bars an ingest appends.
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
marks AS (SELECT Ticker, max(Date) AS MaxDate FROM daily_bars GROUP BY Ticker),
plan AS (SELECT u.Ticker, coalesce(m.MaxDate + 1, (DATE '2026-12-11' - INTERVAL 60 MONTH)::DATE) AS Start, m.MaxDate IS NULL AS IsNew
         FROM (SELECT DISTINCT Ticker FROM tickers WHERE Ticker IS NOT NULL) u LEFT JOIN marks m ON m.Ticker = u.Ticker),
due AS (SELECT f.* FROM dfeed f JOIN plan p ON p.Ticker = f.Ticker
         WHERE f.D IS NOT NULL AND f.D >= p.Start AND f.D <= DATE '2026-12-11'),
ingested AS (
  SELECT Ticker, D AS Date, Open, High, Low, Close, Volume, TIMESTAMPTZ '2026-12-12 00:00:00+00' AS Updated
  FROM (SELECT *, row_number() OVER (PARTITION BY Ticker, D ORDER BY landed_at DESC, Close DESC NULLS LAST,
               Open DESC NULLS LAST, High DESC NULLS LAST, Low DESC NULLS LAST, Volume DESC NULLS LAST, batch_id DESC) AS rn
        FROM due) WHERE rn = 1)
SELECT * FROM ingested
