"""Batch jobs that maintain tables, refresh the dashboard and publish to topics. All are safe to rerun."""
