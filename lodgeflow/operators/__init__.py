"""DataFrame -> DataFrame operators of the three flows."""
