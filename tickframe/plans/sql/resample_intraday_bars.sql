-- Stored 5-minute bars combined into 15-minute bars aligned to 00:00 UTC.
WITH ibars AS (
  SELECT Ticker, Datetime, Open, High, Low, Close, Volume, Updated
  FROM (SELECT *, row_number() OVER (PARTITION BY Ticker, Datetime ORDER BY Updated DESC, Close DESC NULLS LAST,
               Open DESC NULLS LAST, High DESC NULLS LAST, Low DESC NULLS LAST, Volume DESC NULLS LAST) AS rn
        FROM intraday_bars) WHERE rn = 1),
b AS (SELECT *, to_timestamp(floor(epoch(Datetime) / 900) * 900) AS Bucket FROM ibars)
SELECT Ticker, Bucket AS Datetime, arg_min_null(Open, Datetime) AS Open, max(High) AS High, min(Low) AS Low,
       arg_max_null(Close, Datetime) AS Close, sum(Volume)::BIGINT AS Volume, count(*)::BIGINT AS Bars
FROM b GROUP BY Ticker, Bucket
