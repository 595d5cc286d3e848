"""Readers for the stored tables, uploaded files and text lists."""
