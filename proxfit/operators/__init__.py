"""Distributed operators over stored training rows: passes, aggregates and scoring."""
