"""Small numpy routines that run inside tasks, on one Arrow batch or one bounded shard at a time."""
