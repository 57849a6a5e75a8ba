"""DataFrame operators: preparation, wallet features, scoring, reports and checks."""
