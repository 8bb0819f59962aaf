-- Daily feed batches applied in landing order, each against the marks moved by the batches before it.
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
starts AS (SELECT batch_id, min(landed_at) AS s FROM daily_feed GROUP BY batch_id),
rows_ AS (
  SELECT f.*, m.MaxDate, st.s FROM dfeed f
  JOIN (SELECT DISTINCT Ticker FROM tickers WHERE Ticker IS NOT NULL) u ON u.Ticker = f.Ticker
  JOIN starts st ON st.batch_id = f.batch_id
  LEFT JOIN marks m ON m.Ticker = f.Ticker
  WHERE f.D IS NOT NULL AND f.D <= DATE '2026-12-11'
    AND f.D >= coalesce(m.MaxDate + 1, (DATE '2026-12-11' - INTERVAL 60 MONTH)::DATE)),
units AS (SELECT Ticker, batch_id, min(s) AS s, max(D) AS latest FROM rows_ GROUP BY Ticker, batch_id),
passed AS (SELECT Ticker, batch_id, max(latest) OVER (PARTITION BY Ticker ORDER BY s, batch_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p FROM units),
ok AS (SELECT r.* FROM rows_ r JOIN passed q ON q.Ticker = r.Ticker AND q.batch_id = r.batch_id
       WHERE greatest(r.MaxDate, q.p) IS NULL OR r.D > greatest(r.MaxDate, q.p))
SELECT Ticker, D AS Date, Open, High, Low, Close, Volume, TIMESTAMPTZ '2026-12-12 00:00:00+00' AS Updated
FROM (SELECT *, row_number() OVER (PARTITION BY Ticker, batch_id, D ORDER BY landed_at DESC, Close DESC NULLS LAST,
             Open DESC NULLS LAST, High DESC NULLS LAST, Low DESC NULLS LAST, Volume DESC NULLS LAST) AS rn FROM ok)
WHERE rn = 1
