"""Batch jobs: fetch, load, refresh, and report publishing."""
