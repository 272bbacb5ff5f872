"""Named analyses and storing jobs over a folder of shop tables."""
