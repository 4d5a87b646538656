"""Order and courier analytics for a delivery platform, on Spark tables and streams."""
