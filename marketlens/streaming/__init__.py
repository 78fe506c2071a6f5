"""Incremental and streaming maintenance of the daily marts."""
