"""Readers for the input tables, the stage-table store and the exporters."""
