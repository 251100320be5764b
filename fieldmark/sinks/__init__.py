"""Data sinks: output tables, the stored train/val split and image directory trees."""
