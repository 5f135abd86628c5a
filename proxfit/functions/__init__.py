"""Losses and penalties: the per-row and per-weight mathematics of training."""
