"""The versioned store: atomic replacement, committed appends, and listing without a JVM gateway."""

from __future__ import annotations

import os
import tempfile

import pytest

from tickframe.sources.store import Store


class _WithoutGateway:
    """A session seen the way a remote client sees it: no JVM gateway attributes."""

    def __init__(self, spark):
        self._session = spark

    def __getattr__(self, name):
        if name in ("_jvm", "_jsc"):
            raise AttributeError(name)
        return getattr(self._session, name)


def test_replace_publishes_whole_versions_and_ignores_unfinished_ones(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="store-"))
    assert store.replace("t", spark.range(3)) == 3
    assert store.replace("t", spark.range(5)) == 5
    # A version folder without Spark's commit marker is a write still running or one that died.
    os.makedirs(f"{store.location}/t/v-99999999999999999999999")
    assert store.read("t").count() == 5


def test_appends_add_committed_batches_to_the_landed_base(spark):
    sources = tempfile.mkdtemp(prefix="landed-")
    spark.range(2).write.parquet(f"{sources}/t.parquet")
    store = Store(spark, tempfile.mkdtemp(prefix="store-"), sources)
    assert store.append("t", spark.range(10, 13)) == 3
    assert store.append("t", spark.range(0)) == 0
    assert sorted(r[0] for r in store.read("t").collect()) == [0, 1, 10, 11, 12]
    assert store.landing_path("t") == f"{sources}/t.parquet"  # a landed directory is watched as it is


def test_listing_works_without_a_jvm_gateway(spark):
    sources = tempfile.mkdtemp(prefix="landed-")
    spark.range(2).write.parquet(f"{sources}/t.parquet")
    store = Store(spark, tempfile.mkdtemp(prefix="store-"), sources)
    store.append("t", spark.range(5, 6))
    remote = Store(_WithoutGateway(spark), store.location, sources)
    assert sorted(r[0] for r in remote.read("t").collect()) == [0, 1, 5]
    assert remote.landing_path("t") == f"{sources}/t.parquet"


def test_replace_drops_earlier_batches_and_keeps_later_ones(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="store-"))
    store.append("t", spark.range(3))
    store.replace("t", spark.range(10, 12))
    store.append("t", spark.range(20, 21))
    assert sorted(r.id for r in store.read("t").collect()) == [10, 11, 20]


def test_a_missing_table_is_an_error_except_bars(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="store-"))
    assert store.read("daily_bars").count() == 0
    with pytest.raises(FileNotFoundError):
        store.read("tickers")
