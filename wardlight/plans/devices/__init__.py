"""Fleet health monitoring: data loss, outages and device faults."""
