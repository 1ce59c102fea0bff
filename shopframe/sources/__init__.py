"""Readers for the raw shop tables and raw text files."""
