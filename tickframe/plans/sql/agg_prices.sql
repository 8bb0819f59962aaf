-- Closes of each ticker's latest 21 and 63 bars, newest first, with its name.
WITH bars AS (
  SELECT Ticker, Date, Open, High, Low, Close, Volume, Updated
  FROM (SELECT *, row_number() OVER (PARTITION BY Ticker, Date ORDER BY Updated DESC, Close DESC NULLS LAST,
               Open DESC NULLS LAST, High DESC NULLS LAST, Low DESC NULLS LAST, Volume DESC NULLS LAST) AS rn
        FROM daily_bars) WHERE rn = 1),
tk AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY Ticker ORDER BY Updated DESC,
                        Security ASC NULLS LAST, GICS_Sector ASC NULLS LAST) AS rn FROM tickers) WHERE rn = 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY Ticker ORDER BY Date DESC) AS rn FROM bars)
SELECT r.Ticker, any_value(tk.Security) AS Security,
       list(r.Close ORDER BY r.Date DESC) FILTER (WHERE rn <= 21) AS OneMonthPrices,
       list(r.Close ORDER BY r.Date DESC) FILTER (WHERE rn <= 63) AS OneQuarterPrices
FROM ranked r LEFT JOIN tk ON tk.Ticker = r.Ticker GROUP BY r.Ticker
