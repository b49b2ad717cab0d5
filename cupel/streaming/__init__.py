"""Incremental processing, and idempotent sinks that keep stored tables correct on batch replay."""
