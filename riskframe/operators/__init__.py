"""DataFrame transformations: joins, ranking, splits, profiling, metrics and run comparisons."""
