"""Whole jobs: batch entry points that read inputs and write their tables."""
