"""Generic DataFrame transformations, independent of the programme's datasets.

Each assumes that a single key may account for a large share of the rows, and documents how it handles that skew.
"""
