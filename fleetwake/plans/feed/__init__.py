"""Parsing and health monitoring of the raw vehicle and weather feeds."""
