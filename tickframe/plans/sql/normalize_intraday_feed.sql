-- The landed intraday feed, typed; rows without a readable instant left out.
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
  FROM intraday_feed)
SELECT fetch_id, Ticker, T AS Datetime, Open, High, Low, Close, Volume, interval, period, fetched_at FROM ifeed WHERE T IS NOT NULL
