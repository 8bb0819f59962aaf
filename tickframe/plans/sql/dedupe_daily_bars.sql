-- One stored daily bar per (Ticker, Date): latest Updated, then the largest Close, Open, High, Low, Volume (NULL lowest).
SELECT Ticker, Date, Open, High, Low, Close, Volume, Updated
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY Ticker, Date
    ORDER BY Updated DESC, Close DESC NULLS LAST, Open DESC NULLS LAST, High DESC NULLS LAST,
             Low DESC NULLS LAST, Volume DESC NULLS LAST) AS rn
  FROM daily_bars)
WHERE rn = 1
