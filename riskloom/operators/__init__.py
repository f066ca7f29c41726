"""DataFrame transformations: cleaning, features, ranking, metrics and profiling."""
