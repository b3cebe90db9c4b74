"""Graph analyses of the zone-to-zone trip network."""
