-- Per-ticker quality counts over the raw stored daily rows.
WITH exact AS (
  SELECT Ticker, Date, Open, High, Low, Close, Volume, Updated, count(*) AS n FROM daily_bars GROUP BY ALL),
flags AS (
  SELECT *, CASE WHEN Close IS NULL THEN n ELSE 0 END AS nc,
         CASE WHEN Close = 0 THEN n ELSE 0 END AS zc,
         CASE WHEN High < Low THEN n ELSE 0 END AS inv,
         CASE WHEN (Open IS NOT NULL AND Close IS NOT NULL AND High < greatest(Open, Close))
                OR (Open IS NOT NULL AND Close IS NOT NULL AND Low > least(Open, Close)) THEN n ELSE 0 END AS outside
  FROM exact),
days AS (
  SELECT Ticker, Date, sum(n) AS rows_, sum(n - 1) AS rep, count(*) AS versions, sum(nc) AS nc, sum(zc) AS zc,
         sum(inv) AS inv, sum(outside) AS outside
  FROM flags GROUP BY Ticker, Date)
SELECT Ticker, sum(rows_)::BIGINT AS Rows, sum(rep)::BIGINT AS RepeatedRows,
       count(*) FILTER (WHERE versions >= 2)::BIGINT AS ConflictingDates, sum(nc)::BIGINT AS NullCloses,
       sum(zc)::BIGINT AS ZeroCloses, sum(inv)::BIGINT AS InvertedRanges, sum(outside)::BIGINT AS OutsideRange,
       min(Date) AS FirstDate, max(Date) AS LastDate
FROM days GROUP BY Ticker
