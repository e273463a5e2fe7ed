"""DataFrame-to-DataFrame operators: cleaning, features, roll-ups, profiles, statistics, models."""
