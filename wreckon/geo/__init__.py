"""Geospatial analysis of accidents: heat maps, neighborhoods and black spots."""
