"""Whole jobs composed from operators: catalogue build, search routes, offline evaluation."""
