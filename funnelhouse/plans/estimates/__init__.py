"""Sketch-based approximations for queries whose exact results would require shuffling every customer."""
