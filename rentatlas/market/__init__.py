"""Rental market reports: rents, supply, incidents and income, over time and by location."""
