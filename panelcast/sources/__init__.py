"""Reading landed feeds into clean, typed tables, and writing results back out."""
