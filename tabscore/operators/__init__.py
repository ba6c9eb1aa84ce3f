"""DataFrame operators: cleaning, splits, features, metrics, tuning-log analytics,
training and message shaping."""
