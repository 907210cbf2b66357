"""DataFrame-to-DataFrame analyses: cleaning, profiling, catalog, store, market, distributions, funnel, search, rules and copy."""
