"""Sessions, shared storage and task sizes: what every job needs from the cluster."""
