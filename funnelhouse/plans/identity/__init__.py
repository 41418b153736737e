"""Identity resolution jobs that find export rows referring to the same person."""
