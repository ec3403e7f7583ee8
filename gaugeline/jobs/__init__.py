"""Batch jobs that update the store or publish files."""
