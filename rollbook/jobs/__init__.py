"""Batch jobs that run plans and publish the results with their audit tables."""
