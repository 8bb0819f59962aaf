-- Each ticker's last stored bar date.

SELECT Ticker, max(Date) AS MaxDate FROM daily_bars GROUP BY Ticker
