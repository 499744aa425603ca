"""Rating, invoicing, payments and collections."""
