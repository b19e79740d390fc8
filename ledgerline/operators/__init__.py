"""DataFrame operators: cleaning, profiling, summaries, joins, ranks, sampling, encoders, neighbours."""
