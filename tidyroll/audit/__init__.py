"""Profile the raw data and audit the changes made by cleaning."""
