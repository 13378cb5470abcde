"""Chat model clients used by the labelling jobs."""
