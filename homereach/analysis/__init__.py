"""Geographic, scenario and year-over-year analyses of the affordability scores."""
