"""Batch jobs: read raw inputs, quarantine bad records, write outputs, report."""
