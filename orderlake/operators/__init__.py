"""Reusable distributed operators: key checks, top-k, global positions, components, sampling."""
