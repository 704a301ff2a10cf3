"""Jobs that build and maintain the flight tables in the data lake."""
