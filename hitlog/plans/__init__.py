"""Batch jobs and saved reports that chain sources and operators."""
