"""Reusable DataFrame operators shared by the reports and models."""
