"""Configurable limits for the ingest jobs, with production defaults."""

from dataclasses import dataclass

from cabstand.schemas import ZONE_RANGE


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for business rules and data quality checks. Distances are in miles."""

    min_zone: int = ZONE_RANGE[0]
    max_zone: int = ZONE_RANGE[1]
    max_distance: float = 200
    max_fare: float = 1000
    max_duration_hours: float = 24
    min_duration_seconds: float = 30
    future_tolerance_seconds: int = 3600
    max_null_fare_pct: float = 10


@dataclass(frozen=True)
class DedupeWindow:
    """Tumbling pickup-time window within which trips are deduplicated by trip ID.

    A stream accepts late trips until ``lateness_seconds`` after the window ends, then evicts the window's state.
    """

    seconds: int = 86_400
    lateness_seconds: int = 21_600

    def __post_init__(self) -> None:
        if self.seconds <= 0 or self.lateness_seconds < 0:
            raise ValueError(
                "the window must be longer than zero and the lateness must not be negative"
            )
