"""DataFrame-to-DataFrame operators. They take column names as arguments and stay lazy."""
