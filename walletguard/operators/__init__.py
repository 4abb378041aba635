"""DataFrame-to-DataFrame operators: cleaning, splits, encoders, profiles, reports, score tools."""
