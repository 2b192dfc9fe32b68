"""Readers, writers and snapshots for the catalogue and pipeline tables."""

from vitrine.sources.tables import read_catalog, read_table
