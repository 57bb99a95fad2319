"""tilldeck operators."""
