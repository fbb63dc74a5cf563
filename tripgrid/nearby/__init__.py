"""Trip proximity analyses based on true distance, regardless of grid cell boundaries."""
