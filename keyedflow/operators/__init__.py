"""Keyed-event operators over DataFrames (batch plans)."""
