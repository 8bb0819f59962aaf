"""The constituent dimension, rebuilt from stored list pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.operators.dedupe import pick_max
from tickframe.sources.html import first_table_cells, good_pages, header_name

DIMENSION_COLUMNS = ["Ticker", *schemas.TICKER_ATTRIBUTES]


def newest_good_fetches(pages: DataFrame) -> DataFrame:
    """Per list url, its latest fetch with status 200 and a table (ties: largest page_id)."""
    good = good_pages(pages)
    newest = pick_max(good.select("url", "fetched_at", "page_id"), ["url"], ["fetched_at", "page_id"])
    return good.join(newest.select("page_id"), "page_id", "left_semi")


def page_rows(pages: DataFrame) -> DataFrame:
    """(page_id, row_index and the dimension's columns) per data row of each page's first table.

    Columns are named from the header row (see :func:`header_name`); cells
    stay text as written, and an empty cell is NULL. A header a page lacks
    gives NULLs.
    """
    cells = first_table_cells(pages)
    headers = cells.where(F.col("row_index") == 0).select(
        "page_id", "col_index", header_name(F.col("raw")).alias("name"))
    data = cells.where(F.col("row_index") > 0).join(headers, ["page_id", "col_index"], "left")

    def column(name: str) -> F.Column:
        # The first column carrying this name; cells under other names are ignored.
        return F.min_by("text", F.when(F.col("name") == name, F.col("col_index"))).alias(name)

    return data.groupBy("page_id", "row_index").agg(*[column(c) for c in DIMENSION_COLUMNS])


def load_constituents(pages: DataFrame, now: dt.datetime) -> DataFrame:
    """One row per data row of the first table of each url's newest good fetch, stamped ``now``.

    Rows of all urls are combined with repeats kept.
    """
    rows = page_rows(newest_good_fetches(pages))
    return rows.select(*DIMENSION_COLUMNS, F.lit(now).cast("timestamp").alias("Updated"))


def constituent_history(pages: DataFrame) -> DataFrame:
    """Every version of each listed company, with the span over which its list showed it.

    A version is a row whose cells stay exactly the same over an unbroken run
    of good fetches of one url. It ends at the first good fetch that no longer
    shows it, and has no end while the newest one does. In a run, the number
    of the fetch and the number of the row's own appearance grow together, so
    their difference names the run.
    """
    order = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    fetches = good_pages(pages).select("url", "page_id", "fetched_at", F.row_number().over(order).alias("_fetch"),
                                       F.lead("fetched_at").over(order).alias("_next"))
    shown = page_rows(pages).select("page_id", *DIMENSION_COLUMNS).distinct().join(fetches, "page_id")
    content = ["url", *DIMENSION_COLUMNS]
    seen = F.row_number().over(Window.partitionBy(*content).orderBy("_fetch"))
    runs = shown.withColumn("_run", F.col("_fetch") - seen).groupBy(*content, "_run")
    return (runs.agg(F.min_by("fetched_at", "_fetch").alias("ValidFrom"), F.max_by("_next", "_fetch").alias("ValidTo"))
            .drop("_run"))


def listed_symbols(pages: DataFrame) -> DataFrame:
    """(page_id, Ticker): the distinct symbols in the first table of every good fetch."""
    cells = first_table_cells(good_pages(pages))
    symbol_column = (cells.where(F.col("row_index") == 0)
                     .where(header_name(F.col("raw")) == "Ticker")
                     .groupBy("page_id").agg(F.min("col_index").alias("col_index")))
    data = cells.where((F.col("row_index") > 0) & F.col("text").isNotNull())
    return (data.join(symbol_column, ["page_id", "col_index"], "inner")
            .select("page_id", F.col("text").alias("Ticker")).distinct())


def constituent_changes(pages: DataFrame) -> DataFrame:
    """Symbols added to or removed from each list between consecutive good fetches.

    Fetches of one url are ordered by fetch time (ties: page_id); each good
    fetch after the first is compared with the good fetch before it. One row
    per url, fetch and symbol that changed, with Change 'added' or
    'removed'. A fetch that repeats its predecessor gives no rows.

    The pages are read once: every listed symbol yields a "now" row for its
    own fetch and a "before" row for the fetch that follows it, and one
    aggregate on (fetch, symbol) sees which side a symbol is missing from.
    The per-url ordering runs over fetch records only, one row per page.
    """
    fetches = good_pages(pages).select("url", "page_id", "fetched_at")
    order = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    links = fetches.select("url", "page_id", "fetched_at",
                           F.lag("page_id").over(order).alias("prev_id"),
                           F.lead("page_id").over(order).alias("next_id"))
    symbols = listed_symbols(pages).join(links.select("page_id", "next_id"), "page_id", "inner")
    sides = symbols.select("Ticker", F.explode(F.array(
        F.struct(F.col("page_id").alias("page_id"), F.lit(True).alias("now")),
        F.struct(F.col("next_id").alias("page_id"), F.lit(False).alias("now")))).alias("side"))
    seen = (sides.where(F.col("side.page_id").isNotNull())
            .groupBy(F.col("side.page_id").alias("page_id"), "Ticker")
            .agg(F.max(F.col("side.now").cast("int")).alias("in_now"),
                 F.max((~F.col("side.now")).cast("int")).alias("in_before")))
    change = (F.when((F.col("in_now") == 1) & (F.col("in_before") == 0), F.lit("added"))
              .when((F.col("in_now") == 0) & (F.col("in_before") == 1), F.lit("removed")))
    compared = links.where(F.col("prev_id").isNotNull()).select("url", "page_id", "fetched_at")
    return (seen.join(compared, "page_id", "inner")
            .select("url", "page_id", "fetched_at", "Ticker", change.alias("Change"))
            .where(F.col("Change").isNotNull()))
