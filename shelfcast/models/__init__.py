"""Models for demand forecasts, slow-mover rates, lateness and weekly demand patterns."""
