"""Table loads and transfers across SQL databases, the warehouse and files."""
