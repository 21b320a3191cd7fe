"""What a delivery of new files changes in the set of homes without voters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorgap.plans.linkage import LinkageJob
from doorgap.sources.tables import Tables


class EarlierTables(Tables):
    """The input tables as they were before a delivery."""

    def __init__(self, spark: SparkSession, folder: str, loaded_before: str, without_roll: str | None = None):
        """``loaded_before`` is a timestamp with its time zone; ``without_roll`` a roll file that came with the delivery."""
        super().__init__(spark, folder)
        self.loaded_before, self.without_roll = loaded_before, without_roll

    def address_points(self) -> DataFrame:
        return super().address_points().where(F.col("loaded_at") < F.lit(self.loaded_before).cast("timestamp"))

    def voter_rolls(self) -> DataFrame:
        rolls = super().voter_rolls()
        return rolls if self.without_roll is None else rolls.where(F.col("roll_file") != self.without_roll)


def coverage_change(before: LinkageJob, after: LinkageJob) -> DataFrame:
    """Homes without voters in one of two runs only, with change, precinct and how a voter was found.

    ``removed`` homes had no voter before the delivery; ``found_by`` says what the later run has
    for them: a voter at the exact address, at a similar one, or nearby. It is null for homes that
    went for another reason, such as a newly delivered point, and for ``added`` ones. The later run
    should share the earlier one's lookup caches (see :class:`LinkageJob`).
    """
    old, new = (job.run().select("oa_street_address", "cntyvtd") for job in (before, after))
    removed, added = (
        mine.join(other.select("oa_street_address"), "oa_street_address", "left_anti").withColumn("change", F.lit(change))
        for mine, other, change in ((old, new, "removed"), (new, old, "added"))
    )
    found = (
        after.exact.select("oa_street_address", F.lit(1).alias("how"))
        .unionByName(after.fuzzy_links.select(F.col("fuzzy_match").alias("oa_street_address"), F.lit(2).alias("how")))
        .unionByName(after.masked.where("join_mask = 1").select("oa_street_address", F.lit(3).alias("how")))
        .groupBy("oa_street_address").agg(F.min("how").alias("how"))
    )
    found_by = F.element_at(F.array(*map(F.lit, ("exact", "fuzzy", "nearby"))), F.col("how"))
    columns = ["oa_street_address", "change", "cntyvtd", "found_by"]
    return (
        removed.join(found, "oa_street_address", "left").withColumn("found_by", found_by).select(*columns)
        .unionByName(added.withColumn("found_by", F.lit(None).cast("string")).select(*columns))
    )
