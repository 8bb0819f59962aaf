"""Reading and writing tables: landed feeds, stored bars, list pages and the versioned store."""
