"""premia."""
