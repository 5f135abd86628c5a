"""Readers, validators and stored forms of the input tables."""
