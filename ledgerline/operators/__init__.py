"""DataFrame-in, DataFrame-out operators. Row-level operators work the same on
batch and streaming frames."""
