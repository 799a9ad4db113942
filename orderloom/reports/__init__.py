"""Sales, customer and product reports. All order statuses are included unless otherwise noted."""
