-- Every deduplicated daily bar with its simple return against the previous bar of its ticker.
WITH bars AS (
  SELECT Ticker, Date, Open, High, Low, Close, Volume, Updated
  FROM (SELECT *, row_number() OVER (PARTITION BY Ticker, Date ORDER BY Updated DESC, Close DESC NULLS LAST,
               Open DESC NULLS LAST, High DESC NULLS LAST, Low DESC NULLS LAST, Volume DESC NULLS LAST) AS rn
        FROM daily_bars) WHERE rn = 1),
prev AS (SELECT *, lag(Close) OVER (PARTITION BY Ticker ORDER BY Date) AS PrevClose FROM bars)
SELECT Ticker, Date, Open, High, Low, Close, Volume, Updated,
       (Close - PrevClose) / nullif(PrevClose, 0) AS Return
FROM prev
