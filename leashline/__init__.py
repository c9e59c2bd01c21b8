"""Booking analytics, demand forecasting and dynamic pricing for a pet-care marketplace, built on Spark."""
