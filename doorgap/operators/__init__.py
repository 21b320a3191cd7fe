"""DataFrame operators: cleaning, spatial joins, linkage, enrichment, rasters, statistics."""
