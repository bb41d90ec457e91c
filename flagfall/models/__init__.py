"""Models trained on trip facts. Each needs one or two passes over the trips; iterative steps run on aggregates."""
