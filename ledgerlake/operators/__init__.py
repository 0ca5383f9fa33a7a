"""DataFrame operators of the lake: cleaning, star schema, marts, profiling."""
