"""Storage layer: scratch tables, all-or-nothing publishing and versioned tables."""
