"""Spatial analysis: geofences, proximity, congestion and reachability."""
