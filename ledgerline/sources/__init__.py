"""Reading the raw extracts and writing model tables and exports."""
