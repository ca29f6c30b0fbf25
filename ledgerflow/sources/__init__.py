"""Readers for the ledger tables, CSV exports and scoring requests."""
