"""Column expressions for time, exact ratios, geography and arrival delay."""
