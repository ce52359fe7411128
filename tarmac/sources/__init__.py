"""Readers for the flight feed, the CSV line parser and the keyed KPI store."""
