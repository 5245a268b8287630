"""DataFrame-to-DataFrame transformations, lazy and built from Spark expressions."""
