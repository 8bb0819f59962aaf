-- Tickers with at least one daily bar, sorted.

SELECT DISTINCT Ticker FROM daily_bars ORDER BY Ticker
