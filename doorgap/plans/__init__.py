"""Whole jobs composed from the operators: preparation, linkage, analysis, reports."""
