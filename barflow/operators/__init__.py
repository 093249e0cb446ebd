"""DataFrame-in, DataFrame-out operators over bar and trade tables."""
