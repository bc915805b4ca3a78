"""Batch jobs. Each takes storage locations, chains the operators and is safe to rerun after an interruption."""
