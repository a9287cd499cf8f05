"""Idempotent batch jobs that maintain tables under an output directory."""
