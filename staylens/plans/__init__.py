"""Runnable jobs: read the raw tables under a folder and return or store results."""
