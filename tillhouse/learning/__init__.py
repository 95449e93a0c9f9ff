"""Machine learning models trained on the order history."""
