"""DataFrame -> DataFrame transformations over landed responses and stored tables."""
