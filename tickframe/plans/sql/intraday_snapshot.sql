-- Each ticker's newest intraday bar with its name and sector.
WITH ibars AS (
  SELECT Ticker, Datetime, Open, High, Low, Close, Volume, Updated
  FROM (SELECT *, row_number() OVER (PARTITION BY Ticker, Datetime ORDER BY Updated DESC, Close DESC NULLS LAST,
               Open DESC NULLS LAST, High DESC NULLS LAST, Low DESC NULLS LAST, Volume DESC NULLS LAST) AS rn
        FROM intraday_bars) WHERE rn = 1),
tk AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY Ticker ORDER BY Updated DESC,
                        Security ASC NULLS LAST, GICS_Sector ASC NULLS LAST) AS rn FROM tickers) WHERE rn = 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Ticker ORDER BY Datetime DESC) AS rn FROM ibars) WHERE rn = 1)
SELECT l.Ticker, l.Datetime, l.Open, l.High, l.Low, l.Close, l.Volume, tk.Security, tk.GICS_Sector
FROM l LEFT JOIN tk ON tk.Ticker = l.Ticker
