"""Taxi-trip ingestion, marts, quality checks and reports on PySpark."""

from cabstand.session import configure, get_session
from cabstand.settings import DedupeWindow, Thresholds

__all__ = ["DedupeWindow", "Thresholds", "configure", "get_session"]
