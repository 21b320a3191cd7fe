"""Column-level building blocks: text keys, projection math, geometry, scores."""
