"""Small NumPy routines that tasks apply to one batch of rows at a time."""
