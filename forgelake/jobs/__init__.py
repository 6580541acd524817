"""Idempotent jobs that modify a warehouse."""
