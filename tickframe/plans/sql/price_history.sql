-- Six months of deduplicated bars of every ticker, oldest first.
WITH bars AS (
  SELECT Ticker, Date, Open, High, Low, Close, Volume, Updated
  FROM (SELECT *, row_number() OVER (PARTITION BY Ticker, Date ORDER BY Updated DESC, Close DESC NULLS LAST,
               Open DESC NULLS LAST, High DESC NULLS LAST, Low DESC NULLS LAST, Volume DESC NULLS LAST) AS rn
        FROM daily_bars) WHERE rn = 1),
tk AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY Ticker ORDER BY Updated DESC,
                        Security ASC NULLS LAST, GICS_Sector ASC NULLS LAST) AS rn FROM tickers) WHERE rn = 1)
SELECT Ticker, Date, Open, High, Low, Close, Volume FROM bars WHERE Date >= (DATE '2026-12-11' - INTERVAL 6 MONTH)::DATE ORDER BY Ticker, Date
