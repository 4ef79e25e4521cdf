"""Reusable DataFrame operators used by the jobs in ``tallyspark.plans``."""
