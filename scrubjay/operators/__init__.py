"""DataFrame -> DataFrame cleaning and profiling operators."""
