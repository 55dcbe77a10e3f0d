"""Multi-step jobs that publish their results to an output folder."""
