"""DataFrame-in, DataFrame-out operators over the stop/route model."""
