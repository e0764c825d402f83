"""Batch jobs that read sources, apply operators, write the results and generate reports."""
