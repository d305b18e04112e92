"""Batch jobs: named steps that run as one warehouse transaction."""
