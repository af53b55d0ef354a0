"""Jobs: compositions of the operators over named input tables."""
