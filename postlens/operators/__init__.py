"""DataFrame transformations: post annotation, rankings, statistics and chart tables."""
