"""DataFrame operators: cleaning, star schema, features, quantiles, profiles, quotes, reports."""
