"""Readers, writers and ingest jobs for the raw tables and feature tables."""
