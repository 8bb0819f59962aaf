"""The jobs and views, composed from operators and functions."""
