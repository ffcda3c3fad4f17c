"""Multi-step jobs that move data between pipeline stages."""
