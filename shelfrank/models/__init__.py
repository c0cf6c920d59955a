"""Models trained on the event log: purchase propensity, latent factors and visitor segments."""
