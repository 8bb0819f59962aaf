-- Stored daily bars beside the daily bars built from the stored 5-minute bars, with gaps (intraday minus daily).
WITH bars AS (
  SELECT Ticker, Date, Open, High, Low, Close, Volume, Updated
  FROM (SELECT *, row_number() OVER (PARTITION BY Ticker, Date ORDER BY Updated DESC, Close DESC NULLS LAST,
               Open DESC NULLS LAST, High DESC NULLS LAST, Low DESC NULLS LAST, Volume DESC NULLS LAST) AS rn
        FROM daily_bars) WHERE rn = 1),
ibars AS (
  SELECT Ticker, Datetime, Open, High, Low, Close, Volume, Updated
  FROM (SELECT *, row_number() OVER (PARTITION BY Ticker, Datetime ORDER BY Updated DESC, Close DESC NULLS LAST,
               Open DESC NULLS LAST, High DESC NULLS LAST, Low DESC NULLS LAST, Volume DESC NULLS LAST) AS rn
        FROM intraday_bars) WHERE rn = 1),
b AS (SELECT *, CAST(CASE WHEN Datetime < TIMESTAMPTZ '2026-11-01 06:00:00+00'
                          THEN (Datetime AT TIME ZONE 'UTC') - INTERVAL 4 HOUR
                          ELSE (Datetime AT TIME ZONE 'UTC') - INTERVAL 5 HOUR END AS DATE) AS D FROM ibars),
built AS (
  SELECT Ticker, D AS Date, arg_min_null(Open, Datetime) AS Open, max(High) AS High, min(Low) AS Low,
         arg_max_null(Close, Datetime) AS Close, sum(Volume)::BIGINT AS Volume, count(*)::BIGINT AS Bars
  FROM b GROUP BY Ticker, D)
SELECT d.Ticker, d.Date, i.Bars, d.Close AS DailyClose, i.Close AS IntradayClose,
       i.Open - d.Open AS OpenGap, i.High - d.High AS HighGap, i.Low - d.Low AS LowGap, i.Close - d.Close AS CloseGap,
       d.Volume AS DailyVolume, i.Volume AS IntradayVolume,
       coalesce(abs(i.Open - d.Open) < 0.005, false) AND coalesce(abs(i.High - d.High) < 0.005, false)
       AND coalesce(abs(i.Low - d.Low) < 0.005, false) AND coalesce(abs(i.Close - d.Close) < 0.005, false) AS Agrees
FROM bars d JOIN built i ON i.Ticker = d.Ticker AND i.Date = d.Date
