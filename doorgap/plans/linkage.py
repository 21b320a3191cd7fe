"""The linkage job: which homes in the chosen districts have no registered voter.

Stages, each a DataFrame built from the operators:

1. prepare addresses (ZIP repair, keys, dedupe, suffix rule) and voters;
2. clip addresses to the chosen districts (edges included);
3. exact key match, then the leftovers on both sides;
4. blocked fuzzy match of leftover voters to leftover addresses;
5. validate still-unmatched addresses and geocode rejected voters, both
   through cached lookups;
6. mask addresses with a located voter within 10 projected metres, drop
   ineligible ones and assign the precinct that strictly contains each home.

Stages that feed several later actions are written to the run's workspace and
read back, so each is computed once and a lost executor recomputes only from
the last written stage. Every plan then holds a join or two, which also bounds
what the driver must hold at a time.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgap.operators import enrich, linkage, spatial
from doorgap.operators.spatial import PolygonIndex, within_keys
from doorgap.plans import prepare
from doorgap.sources.lookup import Service
from doorgap.sources.store import Store
from doorgap.sources.tables import Tables

CHOSEN_DISTRICTS = ("4810", "4821", "4825")
FINAL_COLUMNS = [
    "x_3081", "y_3081", "oa_lon", "oa_lat", "oa_number", "oa_postcode", "oa_street_address", "oa_street",
    "join_mask", "residential", "vacant", "active", "cntyvtd",
]


def select_districts(districts: DataFrame, ids=CHOSEN_DISTRICTS) -> DataFrame:
    return districts.filter(F.col("geoid").isin(list(ids)))


def clip_to_districts(addresses: DataFrame, districts: DataFrame, ids=CHOSEN_DISTRICTS) -> DataFrame:
    """Addresses whose point intersects a chosen district (edges included), once each."""
    index = PolygonIndex.build(select_districts(districts, ids), "geoid", "geom", srid=4326)
    located = index.locate(addresses.filter(F.col("oa_lon").isNotNull() & F.col("oa_lat").isNotNull()),
                           "oa_lon", "oa_lat", out="_d")
    return located.filter(F.size("_d") > 0).drop("_d")


def assign_precinct(points: DataFrame, precincts: DataFrame, x: str, y: str, out: str = "cntyvtd",
                    precinct_srid: int = 3081, cells_per_part: int = 64) -> DataFrame:
    """Keep points strictly within a precinct (projected coordinates), adding its key.

    Points on any precinct edge, in no precinct or with a null point are dropped.
    """
    index = PolygonIndex.build(precincts, "cntyvtd", "geom", srid=precinct_srid, cells_per_part=cells_per_part)
    located = index.locate(points, x, y, out="_p")
    inside = within_keys("_p")
    touched = F.exists("_p", lambda h: h["on_edge"])
    return (
        located.filter((F.size(inside) > 0) & ~touched)
        .withColumn(out, F.array_min(inside))
        .drop("_p")
    )


def proximity_mask(addresses: DataFrame, voters: DataFrame, radius: float = 10.0) -> DataFrame:
    """join_mask 1 when a located voter lies within ``radius`` projected metres."""
    a = spatial.project_points(addresses, "oa_lon", "oa_lat", "x_3081", "y_3081")
    v = spatial.project_points(
        voters.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull()), "lon", "lat", "vx", "vy"
    )
    return spatial.within_distance_flag(a, v, "x_3081", "y_3081", "vx", "vy", radius, out="join_mask")


class LinkageJob:
    """All stages of one linkage run over one delivery of input tables.

    ``service`` answers address lookups (by default from the delivered table of responses).
    A run that was stopped can start again with the same ``store``: answers that it had received
    count. With ``earlier``, a run uses and extends that run's lookup caches.
    """

    def __init__(
        self,
        tables: Tables,
        store: Store,
        districts=CHOSEN_DISTRICTS,
        threshold: float = 0.867,
        cutoff: float = 0.6,
        radius: float = 10.0,
        materialize: bool = True,
        service: Service | None = None,
        earlier: LinkageJob | None = None,
    ):
        self.tables = tables
        self.store = store
        self.districts = districts
        self.threshold = threshold
        self.cutoff = cutoff
        self.radius = radius
        self.materialize = materialize
        self.service = service
        self.earlier = earlier
        self.name = store.root.rpartition("/")[2]

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return self.store.write(df, name) if self.materialize else df

    # -- preparation ---------------------------------------------------------
    @cached_property
    def raw_addresses(self) -> DataFrame:
        return self.tables.address_points()

    @cached_property
    def zip_index(self) -> PolygonIndex:
        return prepare.zip_index(self.tables.zip_areas())

    @cached_property
    def address_stages(self) -> prepare.PreparedAddresses:
        return prepare.prepare_addresses(self.raw_addresses, self.zip_index)

    @cached_property
    def deduplicated(self) -> DataFrame:
        return self._keep(self.address_stages.deduplicated, "deduplicated_addresses")

    @cached_property
    def prepared_addresses(self) -> DataFrame:
        return self._keep(
            prepare.drop_address_suffixes(self.deduplicated).select(*prepare.PREPARED_COLUMNS), "prepared_addresses"
        )

    @cached_property
    def voters(self) -> DataFrame:
        return self._keep(prepare.prepare_voters(self.tables.voter_rolls(), self.tables.county_codes()),
                          "prepared_voters")

    # -- matching ------------------------------------------------------------
    @cached_property
    def clipped(self) -> DataFrame:
        addresses = self.prepared_addresses.select(*linkage.ADDRESS_COLUMNS)
        return self._keep(clip_to_districts(addresses, self.tables.districts(), self.districts), "clipped_addresses")

    @cached_property
    def exact(self) -> DataFrame:
        return self._keep(linkage.exact_match(self.clipped, self.voters), "exact_matches")

    @cached_property
    def leftover_addresses(self) -> DataFrame:
        return self._keep(linkage.unmatched_addresses(self.clipped, self.voters), "leftover_addresses")

    @cached_property
    def leftover_voters(self) -> DataFrame:
        v = linkage.unmatched_voters(self.voters, self.clipped).select(
            "vf_vanid", "vf_roll_file", "vf_street_no", "vf_zip5", "vf_street_address"
        )
        return self._keep(v, "leftover_voters")

    @cached_property
    def best_matches(self) -> DataFrame:
        return self._keep(
            linkage.fuzzy_best_match(self.leftover_voters, self.leftover_addresses, self.cutoff), "fuzzy_best_matches"
        )

    @cached_property
    def scored_voters(self) -> DataFrame:
        return linkage.attach_fuzzy_scores(self.leftover_voters, self.best_matches)

    @cached_property
    def decided(self) -> DataFrame:
        return self._keep(linkage.split_by_score(self.scored_voters, self.threshold), "decided_voters")

    @cached_property
    def fuzzy_links(self) -> DataFrame:
        return self._keep(linkage.fuzzy_link(self.decided, self.leftover_addresses), "fuzzy_links")

    @cached_property
    def still_unmatched(self) -> DataFrame:
        return self._keep(linkage.still_unmatched_addresses(self.leftover_addresses, self.fuzzy_links),
                          "still_unmatched_addresses")

    # -- enrichment ----------------------------------------------------------
    @cached_property
    def validation_cache(self) -> enrich.LookupCache:
        if self.earlier:
            return self.earlier.validation_cache
        return enrich.LookupCache(enrich.VALIDATION, self.tables.validation_cache(), self.store, "validation_cache")

    @cached_property
    def geocode_cache(self) -> enrich.LookupCache:
        if self.earlier:
            return self.earlier.geocode_cache
        return enrich.LookupCache(enrich.GEOCODE, self.tables.geocode_cache(), self.store, "geocode_cache")

    @cached_property
    def pending_lookups(self) -> DataFrame:
        """Keys needing a validation lookup, as they stand before this run's lookups."""
        return self.store.write(
            enrich.pending_keys(
                self.still_unmatched, "oa_street_address", self.validation_cache.rows(without=f"{self.name}-validation")
            ),
            "pending_lookups",
        )

    @cached_property
    def validation(self) -> DataFrame:
        _ = self.pending_lookups
        out = enrich.cached_lookup(
            self.still_unmatched, enrich.VALIDATION, self.validation_cache,
            self.service or self.tables.lookup_responses(), self.store, f"{self.name}-validation",
        )
        return self.store.write(out, "validation_results")

    @cached_property
    def to_geocode(self) -> DataFrame:
        return self.decided.filter(F.col("decision") == "geocode")

    @cached_property
    def geocodes(self) -> DataFrame:
        out = enrich.cached_lookup(
            self.to_geocode, enrich.GEOCODE, self.geocode_cache, self.service or self.tables.lookup_responses(),
            self.store, f"{self.name}-geocodes",
        ).withColumn("has_point", F.col("ss_lon").isNotNull() & F.col("ss_lat").isNotNull())
        return self.store.write(out, "geocode_results")

    @cached_property
    def geocoded_voters(self) -> DataFrame:
        g = self.geocodes.select(
            "vf_street_address",
            F.when(F.col("has_point"), F.col("ss_lon")).alias("lon"),
            F.when(F.col("has_point"), F.col("ss_lat")).alias("lat"),
        )
        return self.to_geocode.join(g.hint("merge"), "vf_street_address", "left").select(
            "vf_vanid", "vf_roll_file", "vf_street_address", "lon", "lat"
        )

    @cached_property
    def located(self) -> DataFrame:
        return self._keep(linkage.located_voters(self.exact, self.fuzzy_links, self.geocoded_voters),
                          "located_voters")

    # -- final homes ---------------------------------------------------------
    @cached_property
    def masked(self) -> DataFrame:
        mask = proximity_mask(self.still_unmatched, self.located, self.radius)
        return self._keep(mask.select("oa_street_address", "x_3081", "y_3081", "join_mask"), "masked_addresses")

    @cached_property
    def validated(self) -> DataFrame:
        v = self.validation.select("oa_street_address", "residential", "vacant", "active")
        return self.still_unmatched.join(v.hint("merge"), "oa_street_address", "left")

    @cached_property
    def eligible(self) -> DataFrame:
        rows = self.validated.join(self.masked.hint("merge"), "oa_street_address", "inner")
        return self._keep(linkage.keep_eligible_homes(rows), "eligible_homes")

    @cached_property
    def final_homes(self) -> DataFrame:
        homes = assign_precinct(self.eligible, self.tables.precincts(), "x_3081", "y_3081")
        return self.store.write(homes.select(*FINAL_COLUMNS), "homes_without_voters")

    def funnel_counts(self) -> DataFrame:
        """Row counts of every stage as (stage, n)."""
        no_point = F.col("lon").isNull() | F.col("lat").isNull()
        stages = [
            ("raw_addresses", self.raw_addresses),
            ("valid_addresses", self.address_stages.valid),
            ("deduplicated", self.deduplicated),
            ("prepared", self.prepared_addresses),
            ("clipped", self.clipped),
            ("voters", self.voters),
            ("exact_voters", self.exact),
            ("leftover_addresses", self.leftover_addresses),
            ("leftover_voters", self.leftover_voters),
            ("fuzzy_voters", self.fuzzy_links),
            ("still_unmatched_addresses", self.still_unmatched),
            ("pending_lookups", self.pending_lookups),
            ("geocode_voters", self.to_geocode),
            ("failed_geocodes", self.located.filter((F.col("match_method") == "geocoded") & no_point)),
            ("located_voters", self.located.filter(~no_point)),
            ("masked", self.masked.filter(F.col("join_mask") == 1)),
            ("eligible_homes", self.eligible),
            ("final_homes", self.final_homes),
        ]
        parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("stage"), "n") for name, df in stages]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def run(self) -> DataFrame:
        """Run the whole job; returns the final homes table."""
        return self.final_homes

    def run_and_report(self) -> DataFrame:
        """Run the whole job, write the funnel counts beside the final homes, and
        return the final homes table."""
        homes = self.final_homes
        self.store.write(self.funnel_counts(), "funnel_counts")
        return homes
