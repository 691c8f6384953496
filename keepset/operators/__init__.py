"""DataFrame-to-DataFrame transformations. They neither read nor write the caller's files."""
