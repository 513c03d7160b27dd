"""Calculation of monthly courier settlements from orders and sales lines."""
