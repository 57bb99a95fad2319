"""tilldeck streaming."""
