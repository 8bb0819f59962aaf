-- Each ticker's newest deduplicated bar on or before 2026-12-11, with its age in days.
WITH bars AS (
  SELECT Ticker, Date, Open, High, Low, Close, Volume, Updated
  FROM (SELECT *, row_number() OVER (PARTITION BY Ticker, Date ORDER BY Updated DESC, Close DESC NULLS LAST,
               Open DESC NULLS LAST, High DESC NULLS LAST, Low DESC NULLS LAST, Volume DESC NULLS LAST) AS rn
        FROM daily_bars) WHERE rn = 1)
SELECT Ticker, Date, Open, High, Low, Close, Volume, Updated, CAST(DATE '2026-12-11' - Date AS INTEGER) AS Age
FROM (SELECT *, row_number() OVER (PARTITION BY Ticker ORDER BY Date DESC) AS rn
      FROM bars WHERE Date <= DATE '2026-12-11')
WHERE rn = 1
