"""Document quality rules whose thresholds have a guaranteed bound on the false rejection rate."""
