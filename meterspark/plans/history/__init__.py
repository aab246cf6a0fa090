"""Jobs that process the cleaned history of each configured channel."""
