"""Product analytics: ABC/XYZ classification, catalog history, inventory and basket analysis."""
