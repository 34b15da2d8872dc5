"""DataFrame-to-DataFrame transformations. They do not read from paths or write output."""
