"""DataFrame-to-DataFrame operators: joins, features, encoding, statistics and models."""
