-- Each intraday bar's return against the ticker's previous bar.
WITH ibars AS (
  SELECT Ticker, Datetime, Open, High, Low, Close, Volume, Updated
  FROM (SELECT *, row_number() OVER (PARTITION BY Ticker, Datetime ORDER BY Updated DESC, Close DESC NULLS LAST,
               Open DESC NULLS LAST, High DESC NULLS LAST, Low DESC NULLS LAST, Volume DESC NULLS LAST) AS rn
        FROM intraday_bars) WHERE rn = 1),
p AS (SELECT Ticker, Datetime, Close, lag(Close) OVER (PARTITION BY Ticker ORDER BY Datetime) AS PrevClose FROM ibars)
SELECT Ticker, Datetime, Close, PrevClose, (Close - PrevClose) / nullif(PrevClose, 0) AS Return FROM p
