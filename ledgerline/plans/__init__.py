"""Wiring of the operators into a model, and the jobs that build and export it."""
