"""Workload jobs composed from the general operators: text, web logs, service calls,
plant regression and replica manifests."""
