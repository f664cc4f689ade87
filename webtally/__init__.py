"""Compute daily product metrics from web logs with Spark."""
