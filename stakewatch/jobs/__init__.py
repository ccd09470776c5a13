"""Idempotent batch jobs that write tables to a warehouse folder."""
