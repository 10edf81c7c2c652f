"""Ingestion of JSON review feeds into clean, typed tables, and review text analysis."""
