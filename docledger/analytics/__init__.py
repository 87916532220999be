"""Reports and controls on top of the bronze, silver and gold tables."""
