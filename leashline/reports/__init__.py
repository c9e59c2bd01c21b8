"""Descriptive reports on bookings, revenue, clients and data quality."""
