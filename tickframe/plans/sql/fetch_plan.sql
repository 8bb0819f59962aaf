-- Each listed ticker's first day to fetch and whether it is new.
WITH marks AS (SELECT Ticker, max(Date) AS MaxDate FROM daily_bars GROUP BY Ticker)
SELECT u.Ticker, coalesce(m.MaxDate + 1, (DATE '2026-12-11' - INTERVAL 60 MONTH)::DATE) AS Start, m.MaxDate IS NULL AS IsNew
FROM (SELECT DISTINCT Ticker FROM tickers WHERE Ticker IS NOT NULL) u LEFT JOIN marks m ON m.Ticker = u.Ticker
