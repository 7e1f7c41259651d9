"""Structured Streaming loads that keep facts and marts current as raw files arrive."""
