"""Readers: landed tables, topic dumps or live topics, and the text formats."""
