-- The first 50 listed tickers in code point order.

SELECT DISTINCT Ticker FROM tickers WHERE Ticker IS NOT NULL ORDER BY Ticker LIMIT 50
