"""Pack documents into training sequences, grouping related documents together."""
