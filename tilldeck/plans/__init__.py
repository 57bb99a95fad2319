"""tilldeck plans."""
