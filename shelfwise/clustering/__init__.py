"""Feature scaling, k-means fitting, scoring and cluster quality."""
