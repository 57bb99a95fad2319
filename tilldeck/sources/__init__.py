"""tilldeck sources."""
