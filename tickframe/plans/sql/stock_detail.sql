-- Six months of bars with the same day's bands and the candle direction.
WITH bars AS (
  SELECT Ticker, Date, Open, High, Low, Close, Volume, Updated
  FROM (SELECT *, row_number() OVER (PARTITION BY Ticker, Date ORDER BY Updated DESC, Close DESC NULLS LAST,
               Open DESC NULLS LAST, High DESC NULLS LAST, Low DESC NULLS LAST, Volume DESC NULLS LAST) AS rn
        FROM daily_bars) WHERE rn = 1),
tk AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY Ticker ORDER BY Updated DESC,
                        Security ASC NULLS LAST, GICS_Sector ASC NULLS LAST) AS rn FROM tickers) WHERE rn = 1),
prev AS (SELECT *, lag(Close) OVER (PARTITION BY Ticker ORDER BY Date) AS PrevClose FROM bars),
tr AS (SELECT *, CASE WHEN High IS NOT NULL AND Low IS NOT NULL AND PrevClose IS NOT NULL
                      THEN greatest(High - Low, abs(High - PrevClose), abs(Low - PrevClose)) END AS TrueRange
       FROM prev),
ind0 AS (
  SELECT Ticker, Date, Close,
         max(Close) OVER (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN 250 PRECEDING AND CURRENT ROW) AS High_52W,
         min(Close) OVER (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN 250 PRECEDING AND CURRENT ROW) AS Low_52W,
         avg(TrueRange) OVER (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS ATR
  FROM tr),
ind AS (SELECT *, Close + 2 * ATR AS KCUpper, Close - 2 * ATR AS KCLower FROM ind0)
SELECT b.Ticker, b.Date, b.Open, b.High, b.Low, b.Close, b.Volume, i.KCUpper, i.KCLower,
       CASE WHEN b.Close >= b.Open THEN 'up' WHEN b.Close < b.Open THEN 'down' END AS Direction
FROM bars b LEFT JOIN ind i ON i.Ticker = b.Ticker AND i.Date = b.Date
WHERE b.Date >= (DATE '2026-12-11' - INTERVAL 6 MONTH)::DATE ORDER BY b.Ticker, b.Date
