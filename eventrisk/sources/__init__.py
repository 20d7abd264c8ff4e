"""Reading the event tables and writing split, sequence, model and report tables."""
