"""DataFrame -> DataFrame operators: cleaning, quality checks, dedup, key
assignment, dimensional modelling and analytics."""
