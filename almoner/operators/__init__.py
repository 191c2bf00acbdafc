"""DataFrame-to-DataFrame transformations, independent of where the data is stored."""
