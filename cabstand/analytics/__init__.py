"""Fact table analytics beyond the two marts: trends, flows, trip concurrency, sketches and the zone graph."""
