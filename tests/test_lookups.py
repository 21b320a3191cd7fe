"""Lookup services, and caches that outlive a stop. Addresses and answers here are made up."""

import os
import tempfile
import uuid
from collections import Counter
from datetime import datetime

import pytest
from doorgap.operators import enrich
from doorgap.sources.live import LiveTable
from doorgap.sources.lookup import called_service
from doorgap.sources.store import Store
from doorgap.sources.tables import GEOCODE_CACHE_SCHEMA, VALIDATION_CACHE_SCHEMA

KEYS = [f"{n} OAK ST 78701" for n in range(12)]


class CountingService:
    """Answers even house numbers, has nothing for those divisible by three, and fails for number 1 as long as told."""

    def __init__(self):
        calls, failing = (tempfile.mkdtemp(prefix="calls-", dir="/tmp") for _ in range(2))
        self.calls, self.failing = calls, failing

        def client(line, zip_code):
            number = int(line.split()[0])
            open(os.path.join(calls, f"{number}-{uuid.uuid4().hex}"), "w").close()
            if number == 1 and os.path.exists(failing):
                raise ConnectionError("no answer")
            if number % 3 == 0:
                return []
            return [{"rdi": "Residential", "vacant": "N", "latitude": 30.0 + number}, {"rdi": "Commercial"}]

        self.connect = lambda: client

    def counts(self):
        return Counter(int(name.split("-")[0]) for name in os.listdir(self.calls))


@pytest.fixture
def counting():
    return CountingService()


def _cache(spark, store, spec=enrich.VALIDATION, rows=()):
    schema = VALIDATION_CACHE_SCHEMA if spec is enrich.VALIDATION else GEOCODE_CACHE_SCHEMA
    return enrich.LookupCache(spec, spark.createDataFrame(list(rows), schema), store, f"{spec.key}-cache")


def _found(df):
    return {r["oa_street_address"]: (r["residential"], r["vacant"], r["ss_lat"], r["source"]) for r in df.collect()}


def _want(number):
    if number == 1:
        return "invalid", None, None, "failed"
    return ("invalid", None, None, "lookup") if number % 3 == 0 else ("Residential", "N", 30.0 + number, "lookup")


def test_one_call_per_address_also_after_a_stop(spark, counting, monkeypatch):
    store = Store.fresh(spark, "test-lookups")
    service = called_service(counting.connect, store.path("log"), 3)
    keys = spark.createDataFrame([(k,) for k in KEYS * 2], "oa_street_address string")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken:  # stopped after the answers came, before the cache had them
        broken.setattr(enrich.LookupCache, "add", stop)
        with pytest.raises(KeyboardInterrupt):
            enrich.cached_lookup(keys, enrich.VALIDATION, _cache(spark, store), service, store, "run")
    cache = _cache(spark, store)
    rows = enrich.cached_lookup(keys, enrich.VALIDATION, cache, service, store, "run")
    assert _found(rows) == {k: _want(n) for n, k in enumerate(KEYS)}
    assert counting.counts() == {n: 2 if n == 1 else 1 for n in range(12)}
    assert cache.rows().count() == 11

    os.rmdir(counting.failing)
    again = _found(enrich.cached_lookup(keys, enrich.VALIDATION, cache, service, store, "later"))
    assert again.pop(KEYS[1]) == ("Residential", "N", 31.0, "lookup")
    assert {source for *_, source in again.values()} == {"cache"}
    assert counting.counts() == {n: 3 if n == 1 else 1 for n in range(12)}


def test_answers_of_a_lost_job_are_in_the_log(spark, counting):
    log = Store.fresh(spark, "test-log").path("log")
    addresses = spark.createDataFrame([(f"{n} OAK ST", "78701") for n in range(2, 12)], "street_line string, zip_code string")
    first = called_service(counting.connect, log)(addresses).drop("responded_at").collect()
    second = called_service(counting.connect, log)(addresses.union(addresses)).drop("responded_at").collect()
    assert sorted(first) == sorted(second) and len(first) == 14
    assert set(counting.counts().values()) == {1}


def test_retry_of_invalid_addresses(spark, counting):
    store = Store.fresh(spark, "test-retry")
    service = called_service(counting.connect, store.path("log"))

    def row(spec, number, residential, when="2026-01-01"):
        line = f"{number} OAK ST"
        zip_code = ["78701"] if spec.has_zip_column else []
        return (f"{line} 78701", line, *zip_code, residential, None, None, None, None, datetime.fromisoformat(when))

    caches = {
        "validation": _cache(spark, store, rows=[row(enrich.VALIDATION, n, r) for n, r in [
            (1, "invalid"), (2, "invalid"), (2, "invalid"), (3, "invalid"), (4, "invalid"), (4, "Commercial"), (5, "Residential")]]),
        "geocode": _cache(spark, store, enrich.GEOCODE, [row(enrich.GEOCODE, 2, "invalid"), row(enrich.GEOCODE, 8, "Residential")]),
    }
    rows = enrich.retry_invalid(caches, service, store).collect()
    found = {(r["cache"], int(r["address"].split()[0])): (r["outcome"], r["residential"], r["ss_lat"]) for r in rows}
    assert found == {
        ("validation", 1): ("failed", "invalid", None), ("validation", 3): ("none", "invalid", None),
        ("validation", 2): ("found", "Residential", 32.0), ("geocode", 2): ("found", "Residential", 32.0),
    }
    assert counting.counts() == {1: 1, 2: 1, 3: 1}
    kept = Counter((r[0].split()[0], r["residential"]) for r in caches["validation"].rows().collect())
    assert kept == Counter([("1", "invalid"), ("2", "Residential"), ("3", "invalid"), ("4", "invalid"), ("4", "Commercial"), ("5", "Residential")])
    assert caches["geocode"].rows().count() == 2
    second = enrich.retry_invalid(caches, service, Store.fresh(spark, "test-retry")).collect()
    assert {(r["cache"], r["outcome"]) for r in second} == {("validation", "failed"), ("validation", "none")}


def test_live_table_changes_in_one_step(spark):
    store = Store.fresh(spark, "test-live")
    table = LiveTable(store, "numbers", spark.range(3))
    reader = table.read()
    table.add(spark.range(10, 12), "more")
    table.add(spark.range(99, 100), "more")  # a label counts once
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 2, 10, 11]
    before = table.read()
    table.replace(table.read().where("id > 1"))
    assert sorted(r.id for r in table.read().collect()) == [2, 10, 11]
    assert before.count() == 5 and reader.count() == 3
    spark.range(5).write.parquet(store.path("numbers/version-000002/whole"))
    os.remove(store.path("numbers/version-000002/whole/_SUCCESS").removeprefix("file:"))  # a writer that was stopped
    assert table.read().count() == 3
    table.replace(spark.range(1))
    assert table.read().count() == 1
