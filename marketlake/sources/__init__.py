"""Sources: landed document tables, document files, and endpoint fetches."""
