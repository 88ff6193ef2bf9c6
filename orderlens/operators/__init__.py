"""DataFrame operators, one module per area of the retail analytics work."""
