"""Storage layer: scratch space, clustered files and versioned output folders."""
