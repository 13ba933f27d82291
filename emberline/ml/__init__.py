"""Model evaluation, training, tuning, scoring and explanation."""
