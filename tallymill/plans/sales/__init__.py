"""Structure checks, validation and aggregation for JSON sales data."""
