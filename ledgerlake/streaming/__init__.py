"""Structured Streaming jobs over landed invoice-line files.

Every stream reads the landing folder with the declared schema, saves its
progress in a checkpoint folder, and is written so that a stop and restart
from that checkpoint neither loses nor repeats a line.
"""
