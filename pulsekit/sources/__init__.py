"""Readers for the landed export files and the stored tables."""
