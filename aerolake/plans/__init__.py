"""Jobs: loads from the landing zone, back-fills, repairs."""
