"""Listener behaviour models. Each is trained only on data from before its cutoff."""
