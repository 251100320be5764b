"""Data sources: stored tables, incoming CSV files, image folders, saved models and the photo host."""
