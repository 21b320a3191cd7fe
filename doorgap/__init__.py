"""doorgap: address linkage and coverage-gap analysis on Spark.

Given address points, a voter roll and boundary polygons, doorgap cleans and
deduplicates the addresses, links the roll to them by exact, fuzzy and
cached-lookup matching, and reports the homes nobody on the roll lives in,
with their precinct, density clusters and a smoothed heat-map raster.

Every step is a ``DataFrame -> DataFrame`` function; the jobs in
``doorgap.plans`` compose them and write their stage tables to a workspace.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
