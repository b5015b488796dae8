"""Helpers for running on a cluster: sessions, shared storage and concurrent jobs."""
