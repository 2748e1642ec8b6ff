"""Jobs that process the full monthly history of the home value source."""
