"""tilldeck functions."""
