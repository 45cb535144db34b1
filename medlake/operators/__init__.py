"""DataFrame-to-DataFrame transformations, grouped by domain."""
