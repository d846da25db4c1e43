"""Incremental jobs that keep stored tables current as raw files arrive."""
