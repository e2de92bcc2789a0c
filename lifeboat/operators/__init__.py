"""Generic DataFrame operators. Column names and constants are arguments; nothing here knows about passengers."""
