"""Explicit schemas and readers for the raw tables and streams."""
