"""Reading topics and feeds, and writing topics, folders and kept tables."""
