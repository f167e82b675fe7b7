"""Batch jobs that compose operators and models and publish the results."""
