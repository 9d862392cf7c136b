"""Multi-step jobs that write: staging, export, purge, archive runs."""
