"""Readers and writers for the landed feeds, spreadsheets and layer tables."""
