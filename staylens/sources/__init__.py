"""Readers of raw records and writers of stored tables and exports."""
