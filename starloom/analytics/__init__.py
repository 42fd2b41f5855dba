"""Reports and models over the retail star schema. Each takes a ``Star`` of stored or raw tables."""
