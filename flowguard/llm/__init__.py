"""Text-corpus operators: clean, deduplicate, mix, search and encode documents."""
