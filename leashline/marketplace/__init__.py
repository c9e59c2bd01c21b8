"""Marketplace datasets: walkers, owners, reviews and request-to-walker matching."""
