-- Feed bars that restate a stored bar with different values.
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
bars AS (
  SELECT Ticker, Date, Open, High, Low, Close, Volume, Updated
  FROM (SELECT *, row_number() OVER (PARTITION BY Ticker, Date ORDER BY Updated DESC, Close DESC NULLS LAST,
               Open DESC NULLS LAST, High DESC NULLS LAST, Low DESC NULLS LAST, Volume DESC NULLS LAST) AS rn
        FROM daily_bars) WHERE rn = 1),
fed AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Ticker, D ORDER BY landed_at DESC, Close DESC NULLS LAST,
               Open DESC NULLS LAST, High DESC NULLS LAST, Low DESC NULLS LAST, Volume DESC NULLS LAST, batch_id DESC) AS rn
                 FROM dfeed WHERE D IS NOT NULL) WHERE rn = 1),
cmp AS (
  SELECT b.Ticker, b.Date, b.Close AS StoredClose, f.Close AS FeedClose, b.Volume AS StoredVolume, f.Volume AS FeedVolume,
         concat_ws(',', CASE WHEN b.Open IS DISTINCT FROM f.Open THEN 'Open' END,
                        CASE WHEN b.High IS DISTINCT FROM f.High THEN 'High' END,
                        CASE WHEN b.Low IS DISTINCT FROM f.Low THEN 'Low' END,
                        CASE WHEN b.Close IS DISTINCT FROM f.Close THEN 'Close' END,
                        CASE WHEN b.Volume IS DISTINCT FROM f.Volume THEN 'Volume' END) AS Changed
  FROM bars b JOIN fed f ON f.Ticker = b.Ticker AND f.D = b.Date)
SELECT * FROM cmp WHERE Changed <> ''
