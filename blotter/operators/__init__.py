"""DataFrame operators: cleaning and frames, encodings, splits, neighbour search,
extremely randomised trees, resampling, voting and metrics."""
