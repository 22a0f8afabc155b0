"""DataFrame operators: cleaning, profiling, ordering, splits, features, models, metrics."""
