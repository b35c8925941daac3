"""Runnable jobs over a data folder and the resumable end-to-end pipeline."""
