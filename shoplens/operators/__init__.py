"""DataFrame operators: the building blocks the models are made of."""
