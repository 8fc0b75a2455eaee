"""DataFrame -> DataFrame operators of the marketplace model."""
