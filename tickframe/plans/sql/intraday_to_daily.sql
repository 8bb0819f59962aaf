-- Daily bars per exchange trading date (UTC-4 before 2026-11-01, UTC-5 from then) from stored intraday bars.
WITH ibars AS (
  SELECT Ticker, Datetime, Open, High, Low, Close, Volume, Updated
  FROM (SELECT *, row_number() OVER (PARTITION BY Ticker, Datetime ORDER BY Updated DESC, Close DESC NULLS LAST,
               Open DESC NULLS LAST, High DESC NULLS LAST, Low DESC NULLS LAST, Volume DESC NULLS LAST) AS rn
        FROM intraday_bars) WHERE rn = 1),
b AS (SELECT *, CAST(CASE WHEN Datetime < TIMESTAMPTZ '2026-11-01 06:00:00+00'
                          THEN (Datetime AT TIME ZONE 'UTC') - INTERVAL 4 HOUR
                          ELSE (Datetime AT TIME ZONE 'UTC') - INTERVAL 5 HOUR END AS DATE) AS D FROM ibars)
SELECT Ticker, D AS Date, arg_min_null(Open, Datetime) AS Open, max(High) AS High, min(Low) AS Low,
       arg_max_null(Close, Datetime) AS Close, sum(Volume)::BIGINT AS Volume, count(*)::BIGINT AS Bars
FROM b GROUP BY Ticker, D
