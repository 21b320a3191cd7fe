"""Address and voter cleaning operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorgap.functions.text import blank, col_


def normalize_columns(df: DataFrame, prefix: str = "") -> DataFrame:
    """Trim and lower-case column names, spaces to '_', then add ``prefix``."""
    return df.toDF(*[prefix + c.strip().lower().replace(" ", "_") for c in df.columns])


def invalid_reason(number: Column | str, street: Column | str) -> Column:
    """First reason an address cannot form a key, or null when it can."""
    n, s = col_(number), col_(street)
    return (
        F.when(n.isNull() | (n == ""), F.lit("no_number"))
        .when(n == "0", F.lit("zero_number"))
        .when(s.isNull() | (s == ""), F.lit("no_street"))
    )


def drop_invalid_addresses(df: DataFrame, number: str = "number", street: str = "street") -> DataFrame:
    """Drop rows whose number is null, '' or '0', or whose street is null or ''.

    Exact text comparison: '00', ' 0' and a street of spaces stay.
    """
    return df.filter(invalid_reason(number, street).isNull())


def quarantine_invalid_addresses(df: DataFrame, number: str = "number", street: str = "street") -> DataFrame:
    """The rows :func:`drop_invalid_addresses` removes, each with its ``reason``."""
    return df.withColumn("reason", invalid_reason(number, street)).filter(F.col("reason").isNotNull())


def first_by_order(df: DataFrame, key: str, order: Sequence[str], nulls_last: bool = True) -> DataFrame:
    """Keep one whole row per ``key``: the first by ``order`` ascending, nulls last.

    Written as ``min(struct(order..., row))`` per key rather than a window:
    the aggregate combines map-side, so a key held by a third of the rows
    never lands whole in one task.
    """
    payload = [c for c in df.columns if c != key]
    sort_fields = []
    for i, c in enumerate(order):
        if nulls_last:
            sort_fields.append(F.col(c).isNull().alias(f"_n{i}"))
        sort_fields.append(F.col(c).alias(f"_o{i}"))
    best = F.min(F.struct(*sort_fields, F.struct(*payload).alias("_row"))).alias("_best")
    return df.groupBy(key).agg(best).select(key, "_best._row.*").select(*df.columns)


def drop_suffix_duplicates(
    df: DataFrame,
    number: str = "number",
    postcode: str = "postcode",
    street: str = "street",
) -> DataFrame:
    """Drop a row when another with equal number and postcode has a strictly longer
    street ending with this row's street (literal, case-sensitive, no word boundary).

    Read from its end, a street is the start of every longer street that ends in it, and
    these follow it directly when the streets of a (number, postcode) group are sorted that
    way. So each street is compared with the next one only; equal streets share the answer.
    """
    backwards = F.reverse(street)
    group = Window.partitionBy(number, postcode)
    following = F.lead("_backwards").over(group.orderBy("_backwards"))
    longer = (F.col("_following") != F.col("_backwards")) & F.startswith("_following", "_backwards")
    covered = F.max(F.coalesce(longer, F.lit(False))).over(Window.partitionBy(number, postcode, "_backwards"))
    known = F.col(number).isNotNull() & F.col(postcode).isNotNull()
    return (
        df.withColumn("_backwards", backwards).withColumn("_following", following).withColumn("_covered", covered)
        .filter(~(known & F.col("_covered"))).select(*df.columns)
    )


def text_blanks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Read null text as '' in the given columns."""
    return df.select(*[blank(c).alias(c) if c in columns else F.col(c) for c in df.columns])
