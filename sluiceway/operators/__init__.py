"""General-purpose DataFrame transformations."""
