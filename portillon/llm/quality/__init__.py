"""Document quality scoring from pairwise preferences."""
