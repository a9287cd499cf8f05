"""DataFrame transformations. They neither read the current time nor write output."""
