"""Linking voters to address points: exact key joins, anti joins and the
blocked fuzzy match.

Addresses carry ``oa_`` columns with the key ``oa_street_address``; voters
carry ``vf_`` columns with the key ``vf_street_address``.

Both sides of these joins grow with the data, so they ask for a merge join: Spark
estimates a Parquet table by its packed size, and would broadcast millions of keys
that unpacked don't fit into the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgap.functions import fuzzy

ADDRESS_COLUMNS = ["oa_street_address", "oa_number", "oa_street", "oa_postcode", "oa_lon", "oa_lat"]
BLOCK = ["vf_street_no", "vf_zip5"]
TRIPLE = [*BLOCK, "vf_street_address"]
#: Texts of a block that are compared with as many others in one call.
LIST_TEXTS = 256


def _address_keyed(addresses: DataFrame) -> DataFrame:
    return addresses.withColumn("_key", F.upper("oa_street_address"))


def exact_match(addresses: DataFrame, voters: DataFrame) -> DataFrame:
    """One row per voter row whose full key equals an (upper-cased) address key."""
    a = _address_keyed(addresses).select("_key", "oa_street_address", "oa_lon", "oa_lat")
    return voters.join(a.hint("merge"), voters["vf_street_address"] == a["_key"], "inner").select(
        "vf_vanid", "vf_roll_file", "vf_street_address", "oa_street_address", "oa_lon", "oa_lat"
    )


def unmatched_addresses(addresses: DataFrame, voters: DataFrame) -> DataFrame:
    """Addresses whose upper-cased key equals no voter's full key."""
    keys = voters.select(F.col("vf_street_address").alias("_vkey"))
    a = _address_keyed(addresses)
    return a.join(keys.hint("merge"), a["_key"] == keys["_vkey"], "left_anti").drop("_key")


def unmatched_voters(voters: DataFrame, addresses: DataFrame) -> DataFrame:
    """Voter rows whose full key equals no (upper-cased) address key; repeats stay."""
    a = _address_keyed(addresses).select("_key")
    return voters.join(a.hint("merge"), voters["vf_street_address"] == a["_key"], "left_anti")


def distinct_voter_addresses(leftover_voters: DataFrame) -> DataFrame:
    """Distinct (number, ZIP, key) triples with the number of voter rows each."""
    return leftover_voters.groupBy(*TRIPLE).agg(F.count(F.lit(1)).alias("n_voters"))


def _block_lists(df: DataFrame, text: str, out: str, most: int = LIST_TEXTS) -> DataFrame:
    """The texts of each (number, ZIP) block in lists of about ``most`` at most."""
    lists = df.groupBy(*BLOCK).agg(F.ceil(F.count(text) / most).alias("_lists")).filter(F.col("_lists") > 0)
    return (
        df.join(lists.hint("merge"), BLOCK).groupBy(*BLOCK, F.pmod(F.xxhash64(text), "_lists").alias("_list"))
        .agg(F.collect_list(text).alias(out)).drop("_list")
    )


def fuzzy_best_match(leftover_voters: DataFrame, leftover_addresses: DataFrame, cutoff: float = 0.6) -> DataFrame:
    """Best leftover address per distinct voter triple, blocked on (number, ZIP).

    Candidates are ranked by ``ratio(candidate, query)`` and must reach the
    cutoff; ties go to the greatest candidate text. The reported score is
    ``ratio(query, best)``. No candidate gives ``''`` and 0.

    Each block's texts travel as lists of bounded length, so a text is sent once per list of
    the other side and not once per pair; :func:`doorgap.functions.fuzzy.best_matches` compares
    two lists. The best candidate over all lists is chosen with a map-side-combined
    ``max(struct(score, text))``.
    """
    triples = leftover_voters.select(*TRIPLE).distinct()
    cands = leftover_addresses.select(
        F.col("oa_number").alias("vf_street_no"),
        F.col("oa_postcode").alias("vf_zip5"),
        F.col("oa_street_address").alias("_cand"),
    ).distinct()
    texts, others = _block_lists(triples, "vf_street_address", "vf_street_address"), _block_lists(cands, "_cand", "_cands")
    lists = texts.join(others.hint("merge"), BLOCK)
    scored = fuzzy.best_matches(lists, "vf_street_address", "_cands", cutoff)
    best = scored.groupBy(*TRIPLE).agg(F.max(F.struct("rank", F.col("best").alias("_cand"))).alias("_best"))
    best = best.select(*TRIPLE, F.col("_best._cand").alias("fuzzy_match")).withColumn(
        "fuzzy_score", fuzzy.ratio(F.col("vf_street_address"), F.col("fuzzy_match"))
    )
    return triples.join(best.hint("merge"), TRIPLE, "left").select(
        *TRIPLE,
        F.coalesce("fuzzy_match", F.lit("")).alias("fuzzy_match"),
        F.coalesce("fuzzy_score", F.lit(0.0)).alias("fuzzy_score"),
    )


def attach_fuzzy_scores(leftover_voters: DataFrame, best: DataFrame) -> DataFrame:
    """Each leftover voter row with its triple's best match and score."""
    return leftover_voters.join(best.hint("merge"), TRIPLE, "inner").select(
        "vf_vanid", "vf_roll_file", *TRIPLE, "fuzzy_match", "fuzzy_score"
    )


def split_by_score(scored: DataFrame, threshold: float = 0.867) -> DataFrame:
    """decision 'accept' when the unrounded score reaches the threshold, else 'geocode'."""
    return scored.withColumn(
        "decision", F.when(F.col("fuzzy_score") >= F.lit(threshold), "accept").otherwise("geocode")
    )


def fuzzy_link(decided: DataFrame, leftover_addresses: DataFrame) -> DataFrame:
    """Accepted voters with the point of the address they matched."""
    a = leftover_addresses.select(F.col("oa_street_address").alias("fuzzy_match"), "oa_lon", "oa_lat")
    return (
        decided.filter(F.col("decision") == "accept")
        .join(a.hint("merge"), "fuzzy_match", "inner")
        .select("vf_vanid", "vf_roll_file", "vf_street_address", "fuzzy_match", "fuzzy_score", "oa_lon", "oa_lat")
    )


def still_unmatched_addresses(leftover_addresses: DataFrame, links: DataFrame) -> DataFrame:
    """Leftover addresses no accepted link points to; once each."""
    taken = links.select(F.col("fuzzy_match").alias("oa_street_address"))
    return leftover_addresses.join(taken.hint("merge"), "oa_street_address", "left_anti")


def located_voters(exact: DataFrame, links: DataFrame, geocoded: DataFrame) -> DataFrame:
    """Every voter row with its point and how it was found: exact, fuzzy or geocoded."""
    cols = ["vf_vanid", "vf_roll_file", "vf_street_address", "match_method", "lon", "lat"]
    e = exact.select(
        "vf_vanid", "vf_roll_file", "vf_street_address", F.lit("exact").alias("match_method"),
        F.col("oa_lon").alias("lon"), F.col("oa_lat").alias("lat"),
    )
    f = links.select(
        "vf_vanid", "vf_roll_file", "vf_street_address", F.lit("fuzzy").alias("match_method"),
        F.col("oa_lon").alias("lon"), F.col("oa_lat").alias("lat"),
    )
    g = geocoded.select(
        "vf_vanid", "vf_roll_file", "vf_street_address", F.lit("geocoded").alias("match_method"), "lon", "lat"
    )
    return e.select(*cols).unionByName(f.select(*cols)).unionByName(g.select(*cols))


def keep_eligible_homes(df: DataFrame) -> DataFrame:
    """Delete rows where a test is true: not residential, masked, inactive, vacant.

    A test on a null value is not true, so unvalidated rows stay.
    """
    delete = (
        F.coalesce(F.col("residential") != "Residential", F.lit(False))
        | F.coalesce(F.col("join_mask") == 1, F.lit(False))
        | F.coalesce(F.col("active") == "N", F.lit(False))
        | F.coalesce(F.col("vacant") == "Y", F.lit(False))
    )
    return df.filter(~delete)
