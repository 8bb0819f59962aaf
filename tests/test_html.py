"""List pages: first-table cells, header names, the dimension load and the general table reader."""

from __future__ import annotations

import datetime as dt
import html
import re

import duckdb

from tickframe import schemas
from tickframe.plans import constituents

NOW = dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc)
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# A made-up list page: links, entities, a footnote mark, an empty cell, a
# header with a leading space, and a second table that must be ignored.
PAGE = """<html><body><p>Intro &amp; notes</p>
<table class="wikitable"><thead><tr><th>Symbol</th><th>Security</th><th>GICS Sector</th>
<th>GICS Sub-Industry</th><th> CIK</th></tr></thead>
<tbody>
<tr><td><a href="/q/ABC">ABC</a></td><td><a href="/w/x" title="A &amp; B">A &amp; B Caf&#233;</a><sup>[3]</sup></td>
<td></td><td>Rail&nbsp;Freight </td><td>0000123</td></tr>
<tr><td>ABCD.B</td><td>Ñandú Corp</td><td>Energy</td><td>Oil</td><td>0000456</td></tr>
</tbody></table>
<table><tr><th>Effective</th></tr><tr><td>2024-01-01</td></tr></table></body></html>"""
ERROR_PAGE = "<html><body><h1>Service Unavailable</h1></body></html>"


def _pages(spark, rows):
    return spark.createDataFrame(rows, schemas.LISTING_PAGES)


def test_dimension_load_takes_each_urls_newest_good_fetch(spark):
    older = PAGE.replace("ABCD.B", "OLD")
    df = _pages(spark, [
        (1, "u", T0, 200, older),
        (2, "u", T0 + dt.timedelta(days=1), 200, PAGE),
        (3, "u", T0 + dt.timedelta(days=2), 503, ERROR_PAGE),
        (4, "v", T0 + dt.timedelta(days=2), 200, ERROR_PAGE),
    ])
    rows = sorted(constituents.load_constituents(df, NOW).collect(), key=lambda r: r["Ticker"])
    assert [r["Ticker"] for r in rows] == ["ABC", "ABCD.B"]
    assert rows[0]["Security"] == "A & B Café[3]" and rows[0]["GICS_Sector"] is None
    assert rows[1]["CIK"] is None  # the page names it ' CIK', which cleans to '_CIK'
    assert rows[1]["GICS_Sub_Industry"] == "Oil"


def _first_table_by_hand(markup: str) -> list[tuple[int, int, str | None]]:
    table = re.search(r"(?is)<table\b.*?</table\s*>", markup)
    if not table:
        return []
    out = []
    for r, row in enumerate(re.findall(r"(?is)<tr\b.*?</tr\s*>", table.group(0))):
        for c, cell in enumerate(re.findall(r"(?is)<t[dh]\b[^>]*>(.*?)</t[dh]\s*>", row)):
            text = html.unescape(re.sub(r"(?s)<[^>]*>", "", cell)).strip()
            out.append((r, c, text or None))
    return out


def _load_by_hand(stored):
    newest = {}
    for pid, url, fetched, status, markup in stored:
        if status != 200 or not re.search(r"(?is)<table\b.*?</table\s*>", markup):
            continue
        if url not in newest or (fetched, pid) > newest[url][:2]:
            newest[url] = (fetched, pid, markup)
    out = []
    for _, _, markup in newest.values():
        cells = _first_table_by_hand(markup)
        header = {c: t for r, c, t in cells if r == 0}
        names = {}
        for c, raw in header.items():
            name = (raw or "").replace("-", "_").replace(" ", "_").strip()
            names.setdefault("Ticker" if name == "Symbol" else name, c)
        rows = {}
        for r, c, t in cells:
            if r > 0:
                rows.setdefault(r, {})[c] = t
        for r in sorted(rows):
            out.append(tuple(rows[r].get(names[n]) if n in names else None for n in constituents.DIMENSION_COLUMNS))
    return sorted(out, key=repr)


def test_dimension_load_matches_a_direct_reading_of_the_stored_pages(spark, sf001, odd):
    for folder in (sf001, odd):
        path = f"{folder}/listing_pages.parquet"
        stored = duckdb.sql(f"SELECT page_id, url, fetched_at, http_status, html FROM read_parquet('{path}')").fetchall()
        df = spark.read.schema(schemas.LISTING_PAGES).parquet(path)
        got = constituents.load_constituents(df, NOW).drop("Updated").collect()
        assert sorted(map(tuple, got), key=repr) == _load_by_hand(stored)


def _changes_by_hand(stored):
    fetches = {}
    for pid, url, fetched, status, markup in stored:
        if status == 200 and re.search(r"(?is)<table\b.*?</table\s*>", markup):
            fetches.setdefault(url, []).append((fetched, pid, markup))
    out = set()
    for url, items in fetches.items():
        items.sort(key=lambda x: (x[0], x[1]))
        sets = []
        for fetched, pid, markup in items:
            cells = _first_table_by_hand(markup)
            header = {c: t for r, c, t in cells if r == 0}
            col = min((c for c, t in header.items() if t and t.replace("-", "_").replace(" ", "_").strip() == "Symbol"),
                      default=None)
            sets.append({t for r, c, t in cells if r > 0 and c == col and t is not None})
        for i in range(1, len(items)):
            fetched, pid, _ = items[i]
            out |= {(url, pid, fetched, s, "added") for s in sets[i] - sets[i - 1]}
            out |= {(url, pid, fetched, s, "removed") for s in sets[i - 1] - sets[i]}
    return out


def test_constituent_changes_match_a_direct_reading(spark, sf001, odd):
    for folder in (sf001, odd):
        path = f"{folder}/listing_pages.parquet"
        stored = duckdb.sql(f"SELECT page_id, url, fetched_at AT TIME ZONE 'UTC', http_status, html "
                            f"FROM read_parquet('{path}')").fetchall()
        df = spark.read.schema(schemas.LISTING_PAGES).parquet(path)
        got = {tuple(r) for r in constituents.constituent_changes(df).collect()}
        assert got == _changes_by_hand(stored)


def test_constituent_changes_of_made_up_fetches(spark):
    second = PAGE.replace("ABCD.B", "NEWCO")
    df = _pages(spark, [(1, "u", T0, 200, PAGE), (2, "u", T0 + dt.timedelta(days=1), 503, ERROR_PAGE),
                        (3, "u", T0 + dt.timedelta(days=2), 200, second), (4, "u", T0 + dt.timedelta(days=3), 200, second)])
    got = sorted((r["page_id"], r["Ticker"], r["Change"]) for r in constituents.constituent_changes(df).collect())
    assert got == [(3, "ABCD.B", "removed"), (3, "NEWCO", "added")]
