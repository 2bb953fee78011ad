"""DataFrame-in, DataFrame-out building blocks for training, scoring and evaluation."""
