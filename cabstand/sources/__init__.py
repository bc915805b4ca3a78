"""Readers and writers for raw files, message directories, date-partitioned tables, archives and the zone lookup."""
