"""Multi-step jobs that publish, export or merge results."""
