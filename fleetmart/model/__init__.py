"""DataFrame transformations that build the dimensional model."""
