"""Lightweight models of normal traffic volume, rejection risk and event duration."""
