"""Datasets for the dashboard and its map layers."""
