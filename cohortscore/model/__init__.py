"""Feature encoding, training, explanation and selection of propensity models."""
