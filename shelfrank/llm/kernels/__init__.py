"""The array routines and byte formats that run inside tasks, each on an input of bounded size."""
