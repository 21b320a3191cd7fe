"""Cached address lookups (validation of addresses, geocoding of voters).

Answers come from a lookup service (see :mod:`doorgap.sources.lookup`): any function that
takes street lines and ZIPs and returns candidates. A table of responses serves as well.
Results are kept in a cache table: a key found there is never looked up again.

* a key with an ``error`` response is ``'invalid'`` for this run, source
  ``'failed'``, and is not cached, so a later run retries it;
* a key with no candidate is ``'invalid'`` and cached;
* otherwise the ``ok`` candidate with the smallest index wins and is cached;
  when the service answered that candidate more than once, the latest
  answer counts.

A run writes its answers before it adds them to the cache, and later steps read what was
written. Started again in the same workspace after a stop, it takes up those answers.

Keys, caches and responses all grow with the data, so they meet in merge joins (see
:mod:`doorgap.operators.linkage`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgap.functions.text import street_line, zip_part
from doorgap.operators.clean import first_by_order
from doorgap.sources.live import LiveTable
from doorgap.sources.lookup import Service
from doorgap.sources.store import Store

RESULT_FIELDS = ["residential", "vacant", "active", "ss_lon", "ss_lat"]


@dataclass(frozen=True)
class CacheSpec:
    """Column layout of one lookup cache."""

    key: str
    no_zip: str
    has_zip_column: bool

    @property
    def columns(self) -> list[str]:
        cols = [self.key, self.no_zip] + (["zip_code"] if self.has_zip_column else [])
        return cols + RESULT_FIELDS + ["cached_at"]


VALIDATION = CacheSpec("oa_street_address", "oa_street_address_no_zip", True)
GEOCODE = CacheSpec("vf_street_address", "vf_street_address_no_zip", False)


class LookupCache:
    """One row or more per address that was looked up; starts with the delivered cache table."""

    def __init__(self, spec: CacheSpec, delivered: DataFrame, store: Store, name: str):
        self.spec, self.table = spec, LiveTable(store, name, delivered.select(*spec.columns))

    def rows(self, without: str | None = None) -> DataFrame:
        """All cached rows; ``without`` leaves out those that a run of that name added."""
        return self.table.read(without)

    def add(self, rows: DataFrame, run: str) -> None:
        """Add a run's answers; what it added before a stop isn't added again."""
        before = [label for label in self.table.labels() if label.startswith(run)]
        if before:
            key = self.spec.key
            rows = rows.join(self.rows().select(key), key, "left_anti")
        self.table.add(rows.select(*self.spec.columns), f"{run}-{len(before):04}")


def compact_cache(cache: DataFrame, key: str) -> DataFrame:
    """One row per key: the earliest ``cached_at`` (ties: any one), with ``n_rows``."""
    counts = cache.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    first = first_by_order(cache, key, ["cached_at"])
    return first.join(counts, key, "inner")


def ask(pending: DataFrame, key: str, service: Service | DataFrame) -> DataFrame:
    """Look up each pending key once.

    Returns key, street line, ZIP, the result fields and ``outcome``: ``found``, ``none``
    (no candidate) or ``failed``.
    """
    p = pending.select(key).withColumn("_line", street_line(F.col(key))).withColumn("_zip", zip_part(F.col(key)))
    if not isinstance(service, DataFrame):
        service = service(p.select(F.col("_line").alias("street_line"), F.col("_zip").alias("zip_code")).distinct())
    r = service.select(
        F.col("street_line").alias("_line"),
        F.col("zip_code").alias("_zip"),
        "status",
        "candidate_index",
        "rdi",
        F.col("vacant").alias("_vacant"),
        F.col("active").alias("_active"),
        "longitude",
        "latitude",
        "responded_at",
    )
    joined = p.join(r.hint("merge"), ["_line", "_zip"], "left")
    # the first candidate wins; repeated answers for one candidate: the latest
    ok_struct = F.struct(
        F.col("candidate_index").isNull().alias("_unnumbered"),
        "candidate_index",
        (-F.unix_micros("responded_at")).alias("_newest_first"),
        F.col("rdi").alias("residential"),
        F.col("_vacant").alias("vacant"),
        F.col("_active").alias("active"),
        F.col("longitude").alias("ss_lon"),
        F.col("latitude").alias("ss_lat"),
    )
    agg = joined.groupBy(key, "_line", "_zip").agg(
        F.coalesce(F.max(F.col("status") == "error"), F.lit(False)).alias("_error"),
        F.min(F.when(F.col("status") == "ok", ok_struct)).alias("_best"),
    )
    usable = ~F.col("_error") & F.col("_best").isNotNull()
    return agg.select(
        key,
        F.col("_line").alias("street_line"),
        F.col("_zip").alias("zip_code"),
        F.when(usable, F.col("_best.residential")).otherwise(F.lit("invalid")).alias("residential"),
        *(F.when(usable, F.col(f"_best.{c}")).alias(c) for c in RESULT_FIELDS[1:]),
        F.when(F.col("_error"), "failed").when(usable, "found").otherwise("none").alias("outcome"),
    )


def resolve(pending: DataFrame, key: str, service: Service | DataFrame) -> DataFrame:
    """As :func:`ask`, with ``source`` in place of the outcome: ``lookup``, or ``failed``."""
    source = F.when(F.col("outcome") == "failed", "failed").otherwise("lookup")
    return ask(pending, key, service).withColumn("source", source).drop("outcome")


def ask_once(pending: DataFrame, key: str, service: Service | DataFrame, store: Store, run: str) -> DataFrame:
    """As :func:`ask`, written under ``run``.

    If a run of that name has answers in this workspace, only keys without an answer and
    failed ones are looked up.
    """
    answers = LiveTable(store, run)
    before = answers.read()
    if before is not None:
        before = before.where("outcome != 'failed'")
        pending = pending.join(before.select(key).hint("merge"), key, "left_anti")
    now = answers.add(ask(pending, key, service), f"attempt-{len(answers.labels()):04}")
    return now if before is None else before.unionByName(now)


def cached_lookup(
    keys: DataFrame,
    spec: CacheSpec,
    cache: LookupCache,
    service: Service | DataFrame,
    store: Store,
    run_name: str,
) -> DataFrame:
    """Resolve each distinct key once: from the cache, else from the service.

    Returns one row per key with the cache columns (minus ``cached_at``) and ``source``.
    """
    key = spec.key
    distinct_keys = keys.select(key).distinct()
    cached_rows = cache.rows(without=run_name)
    compacted = first_by_order(cached_rows, key, ["cached_at"])
    from_cache = distinct_keys.join(compacted.hint("merge"), key, "inner").select(
        key, spec.no_zip, *(["zip_code"] if spec.has_zip_column else []), *RESULT_FIELDS,
        F.lit("cache").alias("source"),
    )
    pending = distinct_keys.join(cached_rows.select(key).hint("merge"), key, "left_anti")
    source = F.when(F.col("outcome") == "failed", "failed").otherwise("lookup")
    looked = (
        ask_once(pending, key, service, store, run_name)
        .withColumn("source", source).drop("outcome").withColumnRenamed("street_line", spec.no_zip)
    )
    if not spec.has_zip_column:
        looked = looked.drop("zip_code")
    cache.add(
        looked.filter(F.col("source") == "lookup").drop("source").withColumn("cached_at", F.current_timestamp()), run_name
    )
    return from_cache.unionByName(looked)


def retry_invalid(caches: dict[str, LookupCache], service: Service | DataFrame, store: Store) -> DataFrame:
    """Look up again what the caches hold as invalid only, and put found answers in its place.

    An address is looked up once, even if several caches hold it. Returns one row per cache
    and address: cache, address, outcome and the result fields. Found addresses keep only the
    new answer in that cache; all other cache rows stay as they are.
    """
    invalid = None
    for name, cache in caches.items():
        only = F.bool_and(F.coalesce(F.col("residential") == "invalid", F.lit(False)))
        own = (
            cache.rows().groupBy(F.col(cache.spec.key).alias("address")).agg(only.alias("only")).where("only")
            .select(F.lit(name).alias("cache"), "address")
        )
        invalid = own if invalid is None else invalid.unionByName(own)
    # kept as a table: the caches it was read from change below
    invalid = store.write(invalid, "invalid-addresses")
    answers = ask_once(invalid.select("address").distinct(), "address", service, store, "retried-lookups")
    retried = store.write(invalid.join(answers, "address"), "retried-addresses")

    for name, cache in caches.items():
        key, no_zip = cache.spec.key, cache.spec.no_zip
        found = (
            retried.where((F.col("cache") == name) & (F.col("outcome") == "found"))
            .withColumnsRenamed({"address": key, "street_line": no_zip})
            .withColumn("cached_at", F.current_timestamp())
            .select(*cache.spec.columns)
        )
        cache.table.replace(cache.rows().join(found.select(key), key, "left_anti").unionByName(found))
    return retried.select("cache", "address", "outcome", *RESULT_FIELDS)


def pending_keys(keys: DataFrame, key: str, cache_rows: DataFrame | None) -> DataFrame:
    """Distinct keys absent from the cache; all keys when there is no cache."""
    distinct_keys = keys.select(key).distinct()
    if cache_rows is None:
        return distinct_keys
    return distinct_keys.join(cache_rows.select(key).hint("merge"), key, "left_anti")
