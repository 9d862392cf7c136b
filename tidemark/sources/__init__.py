"""Readers and writers: source scans, staging, CSV archives, run logs."""
