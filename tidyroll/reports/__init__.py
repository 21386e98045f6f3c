"""Reports on centres, contacts and the roster, built from the cleaned datasets."""
