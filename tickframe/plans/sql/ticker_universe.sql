-- The distinct listed tickers.

SELECT DISTINCT Ticker FROM tickers WHERE Ticker IS NOT NULL
