"""Business and operational analyses on top of the staged events and current entities."""
