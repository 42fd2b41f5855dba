"""Multi-step jobs that load or modify a warehouse. Each atomically commits at most one version."""
