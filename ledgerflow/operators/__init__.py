"""DataFrame-to-DataFrame operators: silver typing, gold ranking, activity, contracts, deliveries, sketches, networks."""
