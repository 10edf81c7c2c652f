"""Models trained on orders, payments and reviews."""
