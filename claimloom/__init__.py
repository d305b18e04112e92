"""A prescription-claims warehouse on Spark: load, stage, model, audit, mask and report."""

__version__ = "0.1.0"
