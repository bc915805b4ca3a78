"""Audits that trace invalid, duplicate, late and missing data back to its source."""
