"""Repair suggestions for values that cleaning cannot fix: dates, phones, state names and centre codes."""
