"""Complete models built from the operators."""
