-- Each ticker's last stored intraday instant.

SELECT Ticker, max(Datetime) AS MaxDatetime FROM intraday_bars GROUP BY Ticker
