"""URL filtering and main text extraction for raw web pages."""
