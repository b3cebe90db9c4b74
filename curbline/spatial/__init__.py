"""Spatial analyses of trips with coordinates: zones, heat maps, hotspots and corridors."""
