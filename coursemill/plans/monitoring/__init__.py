"""Feed monitoring: late arrivals, volume anomalies, drift and approximate profiling."""
