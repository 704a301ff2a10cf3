"""Reports on airlines, airports, routes and aircraft."""
