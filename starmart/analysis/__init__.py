"""Analyses of the raw sources: their consistency, name trends, geography and spelling variants."""
