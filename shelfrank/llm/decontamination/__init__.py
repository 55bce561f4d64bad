"""Finding benchmark items in documents, word for word or with other numbers, names and units."""
