"""Atomic, retry-safe writes to shared storage."""
