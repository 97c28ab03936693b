"""Batch jobs that combine operators and models and write to an output folder."""
